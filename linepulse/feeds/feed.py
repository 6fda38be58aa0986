"""Per-feed configuration. Jobs depend on this interface rather than on specific feeds."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit, posexplode_outer
from pyspark.sql.types import StructType

from linepulse.models.marts import Mart
from linepulse.models.staging import StagingModel
from linepulse.quality.checks import Check


@dataclass(frozen=True, kw_only=True)
class Feed:
    """Definition of a feed's payload, raw table, validation rules and models.

    Attributes:
        every_minutes: the collectors' polling interval.
        document_type: the SQL type of one document in a response body.
        not_found_is_empty: whether the source returns 404 for an empty result.
        lists: names of the lookup tables that `flatten` takes as keyword arguments; see `using`.
        flatten: explodes the responses' parsed `documents` with `explode_entries` and adds the raw columns.
        keep: the SQL predicate that selects the entries to store; the rest are filtered out.
        schema: the raw table schema.
        required: non-nullable raw columns. A null in any of them rejects the whole poll.
        poll_measures: SQL aggregates over a poll's `row` structs, recorded in the ledger.
        poll_checks: SQL predicates on a ledger entry and `history_start`, the earliest timestamp loaded.
        history_checks: SQL predicates that every stored row must satisfy. If set, they determine
            whether the marts are rebuilt; otherwise the marts follow the latest valid poll.
    """

    name: str
    every_minutes: int
    document_type: str
    not_found_is_empty: bool = False
    lists: tuple[str, ...] = ()
    flatten: Callable[..., DataFrame]
    keep: str = "true"
    schema: StructType
    required: tuple[str, ...]
    poll_measures: Mapping[str, str] = field(default_factory=dict)
    poll_checks: Mapping[str, str]
    history_checks: Mapping[str, str] = field(default_factory=dict)
    staging: StagingModel
    staging_checks: tuple[Check, ...]
    marts: tuple[Mart, ...] = ()

    def using(self, lookups: Mapping[str, DataFrame]) -> Self:
        """Return a copy of the feed with its required lookup tables bound to `flatten`."""
        if missing := set(self.lists) - set(lookups):
            raise ValueError(f"the {self.name} feed needs the lists {sorted(missing)}")
        return replace(
            self,
            lists=(),
            flatten=partial(
                self.flatten, **{name: lookups[name] for name in self.lists}
            ),
        )


def explode_entries(responses: DataFrame, entries: Column) -> DataFrame:
    """Return one row per `entry` with its `position`. A response without entries yields one row with both null.

    `entries_before` counts the entries of preceding responses in the same hash bucket (`lane`).
    It is computed before the explode.
    """
    metadata_cols = ("response_id", "poll_id", "polled_at", "fault", "lane")
    preceding_window = (
        Window.partitionBy("lane")
        .orderBy("response_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    entries_before = coalesce(
        F.sum(array_size("entries")).over(preceding_window), lit(0)
    )
    with_offsets = responses.select(
        *metadata_cols, entries.alias("entries")
    ).withColumn("entries_before", entries_before)
    return with_offsets.select(
        *metadata_cols,
        "entries_before",
        posexplode_outer("entries").alias("position", "entry"),
    )
