"""Register warehouse tables as views in the Spark catalog so SQL and BI tools can query them by name.

A warehouse with a `catalog_prefix` updates its views automatically. This module creates views for a
warehouse that was populated without a prefix, or in a session with a different catalog.
"""

from collections.abc import Iterable
from functools import partial

from linepulse.feeds.feed import Feed
from linepulse.session import run_concurrently
from linepulse.sources.warehouse import PUBLIC_NAMESPACES, Warehouse


def refresh_views(warehouse: Warehouse, feeds: Iterable[Feed]) -> None:
    """Recreate the views for all public tables and staging models if the warehouse has a `catalog_prefix`."""
    if warehouse.catalog_prefix is None:
        return
    tables = [
        (namespace, table)
        for namespace in PUBLIC_NAMESPACES
        for table in warehouse.tables(namespace)
    ]
    run_concurrently(
        warehouse.spark, *(partial(warehouse.expose, *table) for table in tables)
    )
    for feed in feeds:
        create_staging_view(warehouse, feed)


def create_staging_view(warehouse: Warehouse, feed: Feed) -> None:
    """Create `staging.stg_<feed>`. It references the raw history view by name, so it stays in sync with it."""
    if warehouse.catalog_prefix is not None and warehouse.raw(feed.name).exists:
        warehouse.define_view(
            "staging",
            f"stg_{feed.name}",
            feed.staging.sql(warehouse.view_name("raw", feed.name)),
        )


def ensure_history_views(warehouse: Warehouse, feed: Feed) -> None:
    """Create the feed's raw history and staging views if they are missing from the catalog."""
    staging_view = warehouse.view_name("staging", f"stg_{feed.name}")
    if (
        warehouse.catalog_prefix is not None
        and not warehouse.spark.catalog.tableExists(staging_view)
    ):
        warehouse.expose("raw", warehouse.raw(feed.name))
        create_staging_view(warehouse, feed)
