"""Warehouse layout: the available tables and their locations under a root directory."""

import uuid
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import SparkSession

from linepulse.session import scratch_path
from linepulse.sources.files import Folder
from linepulse.sources.table import Table

# User-facing namespaces. The others hold internal job state.
PUBLIC_NAMESPACES = ("raw", "set_aside", "ledger", "runs", "marts", "panels", "reports")
NAMESPACES = (*PUBLIC_NAMESPACES, "state", "models")


@dataclass(frozen=True)
class Warehouse:
    """Opens tables at their latest version. Only a table's first writer needs to specify its date column.

    If `catalog_prefix` is set, even to an empty string, each public table has a view in the session catalog,
    such as `<prefix>marts.mart_line_performance`. Any job that changes the table also refreshes its view.
    """

    spark: SparkSession
    root: str
    catalog_prefix: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, in_catalog: bool = False) -> Self:
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(
            spark,
            scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex}_" if in_catalog else None,
        )

    def raw(self, feed: str) -> Table:
        """Open a feed's append-only history table."""
        return self.table("raw", feed, "ingested_date")

    def set_aside(self, feed: str) -> Table:
        """Open the quarantine table for imported rows that are missing a required column."""
        return self.table("set_aside", feed)

    def ledger(self, feed: str) -> Table:
        """Open the ledger that records the outcome of each poll of a feed."""
        return self.table("ledger", feed, "polled_date")

    def runs(self, feed: str) -> Table:
        """Open the table that records the counts and outcome of each run of a feed."""
        return self.table("runs", feed)

    def state(
        self, name: str, date_column: str | None = None, order: tuple[str, ...] = ()
    ) -> Table:
        """Open a state table of running totals, used to update a mart without rescanning history."""
        return self.table("state", name, date_column, order)

    def mart(self, name: str, date_column: str | None = None) -> Table:
        return self.table("marts", name, date_column)

    def panel(self, name: str) -> Table:
        return self.table("panels", name)

    def report(self, name: str) -> Table:
        return self.table("reports", name)

    def model(self, name: str) -> Table:
        """Open the table that stores a trained model."""
        return self.table("models", name)

    def table(
        self,
        namespace: str,
        name: str,
        date_column: str | None = None,
        order: tuple[str, ...] = (),
    ) -> Table:
        refresh_view = (
            partial(self.expose, namespace) if namespace in PUBLIC_NAMESPACES else None
        )
        return Table(
            self.spark,
            self.path(namespace, name),
            date_column,
            on_change=refresh_view,
            order=order,
        )

    def expose(self, namespace: str, table: Table) -> None:
        """Point the table's view at its current snapshot, if catalog views are enabled."""
        if self.catalog_prefix is not None:
            self.define_view(namespace, table.name, table.sql())

    def define_view(self, namespace: str, name: str, query: str) -> None:
        """Create or update a view. Uses ALTER VIEW because replacing a view briefly makes it unavailable."""
        if self.spark.catalog.tableExists(view := self.view_name(namespace, name)):
            self.spark.sql(f"ALTER VIEW {view} AS {query}")
            return
        # Dropping a namespace deletes its location, so keep that separate from the table data.
        location = self.path("catalog", namespace)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.catalog_prefix}{namespace} LOCATION {location!r}"
        )
        self.spark.sql(f"CREATE VIEW {view} AS {query}")

    def view_name(self, namespace: str, name: str) -> str:
        return f"{self.catalog_prefix}{namespace}.{name}"

    def tables(self, namespace: str) -> list[Table]:
        """List all committed tables in a namespace."""
        candidates = (
            self.table(namespace, name)
            for name in Folder(self.spark, self.root).names(f"{namespace}/*")
        )
        return [table for table in candidates if table.exists]

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])
