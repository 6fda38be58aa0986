"""Full and incremental mart builds.

Every job writes a mart through its totals, a date-partitioned aggregate table that is updated in one of two ways:

* If the warehouse has raw history for the feed, that is the source of truth. New rows are appended to it,
  and changed partitions are recomputed from it, which also picks up backfills and deletions.
* Otherwise rows are merged directly into the totals. A bookmark committed with the totals
  prevents double counting.

The mart is then refreshed from the totals that changed since its last write, so if a job stops between
the two steps, the next one completes it. Both steps apply the stored `MartPolicy`. A job that would
lose rows written by another job raises ValueError and changes nothing.
"""

from collections.abc import Callable, Sequence
from datetime import date
from enum import StrEnum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, struct, when

from linepulse.feeds.registry import FEEDS
from linepulse.functions.clock import from_micros, is_in_dates, utc_date
from linepulse.models.marts import Mart
from linepulse.operators.frames import (
    distinct_dates,
    figures,
    union_all,
    with_matching_row,
)
from linepulse.operators.joins import latest_rows_per_key
from linepulse.plans.history import LoadProgress, import_history
from linepulse.plans.policy import MartPolicy
from linepulse.session import checkpoint, map_concurrently
from linepulse.sources.table import PartitionDate, TableProperties, Table
from linepulse.sources.warehouse import Warehouse


class AdmissionRule(StrEnum):
    """Selects the raw history rows that a mart is built from. Imported rows are always included."""

    ALL_ROWS = auto()
    VALID_POLLS = auto()
    # Invalid polls are deferred until a valid one arrives. A load that admits no rows leaves the mart unchanged.
    UP_TO_LATEST_VALID_POLL = auto()

    def rows(self, progress: LoadProgress) -> str:
        """Return the SQL predicate that selects admitted raw rows."""
        if self is not AdmissionRule.UP_TO_LATEST_VALID_POLL:
            return (
                "true" if self is AdmissionRule.ALL_ROWS else "poll_valid IS NOT FALSE"
            )
        if progress.valid_until is None:
            return "poll_id IS NULL"
        return f"poll_id IS NULL OR ingested_at <= timestamp_micros({progress.valid_until})"

    def undecided_from(self, progress: LoadProgress) -> date:
        """Return the earliest date whose rows may be admitted later even if they do not change."""
        if self is not AdmissionRule.UP_TO_LATEST_VALID_POLL:
            return date.max
        return (
            date.min
            if progress.valid_until is None
            else from_micros(progress.valid_until).date()
        )


def merge_rows(
    table: Table,
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    marks: TableProperties | None = None,
) -> None:
    """Merge `rows` into the table using `combine`, reading and rewriting only the affected date partitions."""
    if not table.exists:
        table.overwrite(combine(rows), marks)
        return
    dates = distinct_dates(rows, table.date_column) if table.date_column else {None}
    table.replace(dates, combine(union_all([table.read(dates), rows])), marks)


def get_bookmark(table: Table, source: str) -> int | None:
    """Return the table's bookmark for `source`. A table may have only one source, since two could overlap."""
    if table.exists and source not in table.marks:
        raise ValueError(
            f"{table.name} is kept current from {sorted(table.marks)}, not from {source}"
        )
    return table.marks.get(source)


def rebuild_mart(
    warehouse: Warehouse, mart: Mart, raw: DataFrame | None = None
) -> DataFrame:
    """Fully rebuild the mart from `raw` (default: the warehouse's entire raw history) and return the stored result."""
    raw_table = warehouse.raw(mart.feed)
    policy = MartPolicy.of(warehouse, mart)
    if raw is None:
        raw = raw_table.read()
        properties = _history_properties(raw_table, AdmissionRule.ALL_ROWS, policy)
    else:
        properties = _external_source_properties(raw, raw_table, policy)
    totals_table(warehouse, mart).overwrite(
        mart.totals_of(policy.corrected(raw)), properties
    )
    refresh_from_totals(warehouse, mart)
    return warehouse.mart(mart.name).read()


def store_marts(warehouse: Warehouse, marts: Sequence[Mart]) -> None:
    """Fully rebuild marts from the warehouse's raw history. Marts that aggregate the same rows share one scan."""
    corrections = {
        mart.name: MartPolicy.of(warehouse, mart).correction for mart in marts
    }

    def find_finest_grain_mart(mart: Mart) -> Mart:
        candidates = (
            other
            for other in marts
            if other.refines(mart) and corrections[other.name] == corrections[mart.name]
        )
        return max(candidates, key=lambda other: len(other.totals.keys), default=mart)

    def rebuild_with_rollups(mart: Mart) -> None:
        rebuild_mart(warehouse, mart)
        totals = totals_table(warehouse, mart)
        for rollup_mart in (
            other
            for other in marts
            if other is not mart and find_finest_grain_mart(other) is mart
        ):
            totals_table(warehouse, rollup_mart).overwrite(
                rollup_mart.totals.combine(totals.read()), totals.marks
            )
            refresh_from_totals(warehouse, rollup_mart)

    map_concurrently(
        warehouse.spark,
        rebuild_with_rollups,
        [mart for mart in marts if find_finest_grain_mart(mart) is mart],
    )


def rebuild_date_partitions(warehouse: Warehouse, mart: Mart, raw: DataFrame) -> None:
    """Rebuild the date partitions present in `raw` from its rows, keeping all other partitions."""
    totals = totals_table(warehouse, mart)
    policy = MartPolicy.of(warehouse, mart)
    properties = _external_source_properties(
        raw, warehouse.raw(mart.feed), policy, totals.marks.get("id")
    )
    totals.replace(
        distinct_dates(raw, utc_date("ingested_at")),
        mart.totals_of(policy.corrected(raw)),
        properties,
    )
    refresh_from_totals(warehouse, mart)


def merge_new_rows(warehouse: Warehouse, mart: Mart, raw: DataFrame) -> None:
    """Merge the rows of `raw` that the mart does not already include.

    If raw history exists, rows whose ids are missing from it are new and are appended to it.
    Otherwise, new rows are those with ids above the highest id merged so far.
    """
    totals = totals_table(warehouse, mart)
    if has_history(warehouse, mart):
        require_history_coverage(warehouse, mart)
        import_history(warehouse, FEEDS[mart.feed], raw, required=())
        refresh_mart(
            warehouse,
            mart,
            AdmissionRule(totals.marks.get("admission", AdmissionRule.ALL_ROWS)),
        )
        return
    last_merged_id = get_bookmark(totals, "id")
    new_df = raw if last_merged_id is None else raw.filter(col("id") > last_merged_id)
    last_id = figures(new_df, last_id="max(id)").last_id
    if last_id is not None or not totals.exists:
        merge_into_totals(
            warehouse, mart, mart.measure(new_df, mart.scoring), {"id": last_id}
        )
    refresh_from_totals(warehouse, mart)


def merge_into_marts(
    warehouse: Warehouse, marts: Sequence[Mart], raw: DataFrame
) -> None:
    """Apply `merge_new_rows` to several marts of one feed, importing into their shared raw history only once."""
    imported = False
    for mart in marts:
        if imported and has_history(warehouse, mart):
            admission = totals_table(warehouse, mart).marks.get(
                "admission", AdmissionRule.ALL_ROWS
            )
            refresh_mart(warehouse, mart, AdmissionRule(admission))
        else:
            imported = has_history(warehouse, mart)
            merge_new_rows(warehouse, mart, raw)


def has_history(warehouse: Warehouse, mart: Mart) -> bool:
    """Return whether the mart's feed ever had rows imported or loaded, or the mart was built from its empty history."""
    return (
        LoadProgress.of(warehouse.raw(mart.feed)) != LoadProgress()
        or "admission" in totals_table(warehouse, mart).marks
    )


def merge_into_totals(
    warehouse: Warehouse, mart: Mart, measures_df: DataFrame, marks: TableProperties
) -> None:
    """Merge `measures_df` into the totals of a mart that is not backed by raw history."""
    totals = totals_table(warehouse, mart)
    if MartPolicy.of(warehouse, mart).correction:
        raise ValueError(
            f"{mart.name} is corrected, which needs the earlier raw rows: import them first"
        )
    if not totals.exists and warehouse.mart(mart.name).folders():
        raise ValueError(
            f"{mart.name} has rows but no totals to merge into: rebuild it first"
        )
    merge_rows(totals, measures_df, mart.totals.combine, marks)


def require_history_coverage(warehouse: Warehouse, mart: Mart) -> None:
    """Raise ValueError unless raw history covers every row that the mart received from an external source."""
    raw_table = warehouse.raw(mart.feed)
    totals = totals_table(warehouse, mart)
    if "admission" in totals.marks or not totals.folders():
        return
    # The first measure of every totals table is its row count.
    uncovered_df = totals.read()
    count_column = next(iter(mart.totals.measures))
    if raw_table.exists:
        joined_df = with_matching_row(
            uncovered_df,
            mart.totals_of(raw_table.read(totals.dates())),
            mart.totals.keys,
            "stored",
        )
        uncovered_df = joined_df.filter(
            f"{count_column} > coalesce(stored.{count_column}, 0)"
        )
    if not uncovered_df.isEmpty():
        raise ValueError(
            f"{mart.name} holds rows that raw history lacks: import them, or rebuild the mart without"
        )


def refresh_mart(
    warehouse: Warehouse, mart: Mart, admission: AdmissionRule = AdmissionRule.ALL_ROWS
) -> None:
    """Refresh the mart from the warehouse's raw history, reading only the changed date partitions."""
    raw_table = warehouse.raw(mart.feed)
    totals = totals_table(warehouse, mart)
    policy = MartPolicy.of(warehouse, mart)
    properties = _history_properties(raw_table, admission, policy)
    changed_properties = {
        name for name, value in properties.items() if totals.marks.get(name) != value
    }
    if (
        admission is AdmissionRule.UP_TO_LATEST_VALID_POLL
        and not changed_properties & {"releases", "correction"}
    ):
        changed_properties = set()

    def compute_totals(raw_df: DataFrame) -> DataFrame:
        return mart.totals_of(
            policy.corrected(raw_df.filter(admission.rows(LoadProgress.of(raw_table))))
        )

    if "correction" in changed_properties or (
        changed_properties and "admission" not in totals.marks
    ):
        require_history_coverage(warehouse, mart)
        totals.overwrite(compute_totals(raw_table.read()), properties)
    elif changed_properties:
        dates = raw_table.dates_changed_since(totals.marks["history_version"])
        dates |= raw_table.dates_from(
            date.fromisoformat(totals.marks["undecided_from"])
        )
        if "admission" in changed_properties:
            # Every admission rule includes imported rows, so only partitions with polled rows are affected.
            dates |= distinct_dates(
                raw_table.read(raw_table.dates() - dates).filter("poll_id IS NOT NULL"),
                raw_table.date_column,
            )
        totals.replace(dates, compute_totals(raw_table.read(dates)), properties)
    refresh_from_totals(warehouse, mart)


def refresh_from_totals(warehouse: Warehouse, mart: Mart) -> None:
    """Rewrite the mart partitions that depend on totals changed since the mart's last write."""
    totals = totals_table(warehouse, mart)
    mart_table = warehouse.mart(mart.name, mart.date_column)
    last_synced_version = mart_table.marks.get("totals_version")
    properties = {"totals_version": totals.version}
    dates = (
        totals.dates_changed_since(last_synced_version)
        if last_synced_version
        else totals.dates() | mart_table.dates()
    )
    if last_synced_version and not dates:
        return
    if not mart.date_column:
        mart_table.overwrite(mart.from_totals(totals.read()), properties)
        return
    if MartPolicy.of(warehouse, mart).gated:
        dates -= distinct_dates(
            totals.read(dates).filter("failing > 0"), totals.date_column
        )
    if mart.looks_back_by:
        # Any later date may depend on a changed one through the lookback, and null dates sort last.
        dates |= totals.dates_from(min(dates - {None}, default=None)) | {None}
    range_partitioned = bool(mart.gathered_by) and not mart.looks_back_by
    if mart.looks_back_by and totals.dates() - dates:
        preceding_df = _read_preceding_totals(totals, mart.looks_back_by, dates)
        mart_df = mart.from_totals(totals.read(dates).union(preceding_df)).filter(
            is_in_dates(col(mart.date_column), dates)
        )
    else:
        mart_df = mart.from_totals(totals.read(dates), range_partitioned)
    mart_table.replace(dates, mart_df, properties, rebalance=not range_partitioned)


def totals_table(warehouse: Warehouse, mart: Mart) -> Table:
    return warehouse.state(
        mart.totals.name, mart.totals.date_column, order=mart.totals.keys
    )


def with_change_type(before: Table, after: Table, key: tuple[str, ...]) -> DataFrame:
    """Label each row of `after` as 'inserted', 'updated' or 'unchanged' relative to the earlier version `before`."""
    changed_dates = after.dates_changed_since(before.version)
    change_type = (
        when(isnull("earlier"), "inserted")
        .when(col("earlier") == struct(*after.schema.names), "unchanged")
        .otherwise("updated")
    )
    joined_df = with_matching_row(
        after.read(changed_dates), before.read(changed_dates), key, "earlier"
    )
    unchanged_df = after.read(after.dates() - changed_dates).withColumn(
        "change_type", lit("unchanged")
    )
    return (
        joined_df.withColumn("change_type", change_type)
        .drop("earlier")
        .union(unchanged_df)
    )


def _read_preceding_totals(
    totals: Table, key: str, dates: set[PartitionDate]
) -> DataFrame:
    """Read totals before `dates` (the table's trailing partitions), including the latest row for each `key` in them.

    The previous partition usually has every key. Older ones are scanned, once, only if a key is new or reappears after a gap.
    """
    earlier_dates = totals.dates() - dates
    date_column = totals.date_column
    previous_partition_df = totals.read([max(earlier_dates)])
    missing_keys_df = (
        totals.read(dates).select(key).subtract(previous_partition_df.select(key))
    )
    if missing_keys_df.isEmpty():
        return previous_partition_df
    older_df = checkpoint(totals.read(earlier_dates).join(missing_keys_df, key, "semi"))
    return previous_partition_df.unionByName(
        latest_rows_per_key(older_df, [key], date_column, spread_by=date_column)
    )


def _history_properties(
    raw: Table, admission: AdmissionRule, policy: MartPolicy
) -> TableProperties:
    progress = LoadProgress.of(raw)
    return {
        "admission": admission,
        "history_version": raw.version,
        "undecided_from": admission.undecided_from(progress).isoformat(),
        "releases": progress.releases,
        "correction": policy.correction,
    }


def _external_source_properties(
    rows: DataFrame,
    raw_table: Table,
    policy: MartPolicy,
    last_merged_id: int | None = None,
) -> TableProperties:
    """Return the table properties for totals built from external `rows` rather than the warehouse's `raw_table`."""
    last_id = figures(rows, last_id=greatest(F.max("id"), lit(last_merged_id))).last_id
    return {
        "id": last_id,
        "releases": LoadProgress.of(raw_table).releases,
        "correction": policy.correction,
    }
