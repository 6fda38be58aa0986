"""Raw history ingestion: a one-time backfill from an export, then incremental loads of landed polls."""

import logging
from collections import Counter
from dataclasses import asdict, dataclass, replace
from datetime import date
from math import ceil
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id
from pyspark.sql.types import StructType

from linepulse import schemas
from linepulse.feeds.feed import Feed
from linepulse.feeds.polls import (
    entries_of,
    first_null_column,
    validate_polls,
    extract_poll_metadata,
    build_raw_rows,
    summarise_polls,
)
from linepulse.feeds.responses import NUM_BUCKETS
from linepulse.functions.clock import from_micros, utc_date
from linepulse.operators.frames import (
    distinct_dates,
    figures,
    alias_expressions,
    union_all,
)
from linepulse.plans.catalog import ensure_history_views
from linepulse.session import FILES_PER_TASK, checkpoint, files_per_task
from linepulse.sources.table import Table
from linepulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Shuffle an import by date only if its file count would otherwise exceed this multiple of the minimum.
_MAX_DATE_SCATTER = 8
# Target rows per sort task. Exports compress so well that one input task may read ten times this many.
ROWS_PER_SORT = 1_000_000


@dataclass(frozen=True)
class LoadProgress:
    """Metadata committed with every append to a raw table. Timestamps are microseconds since the epoch.

    Attributes:
        last_id: high-water mark for stored IDs.
        history_start: earliest timestamp ever loaded.
        valid_until: timestamp of the latest valid poll.
        loads: number of poll batches appended.
        releases: number of appends with new data for the marts: an import, or a poll at or before `valid_until`.
    """

    last_id: int = 0
    history_start: int | None = None
    valid_until: int | None = None
    loads: int = 0
    releases: int = 0

    @classmethod
    def of(cls, raw: Table) -> Self:
        return cls(**raw.marks)

    def after_import(self, last_id: int, start: int | None) -> Self:
        return replace(
            self,
            last_id=max(self.last_id, last_id),
            history_start=_min_non_null(self.history_start, start),
            releases=self.releases + 1,
        )

    def after_load(
        self, ids_reserved: int, start: int | None, latest_valid: int | None
    ) -> Self:
        valid_until = _max_non_null(self.valid_until, latest_valid)
        has_new_mart_input = (
            start is not None and valid_until is not None and start <= valid_until
        )
        return replace(
            self,
            last_id=self.last_id + ids_reserved,
            history_start=_min_non_null(self.history_start, start),
            valid_until=valid_until,
            loads=self.loads + 1,
            releases=self.releases + has_new_mart_input,
        )


def open_history(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the feed's raw table, creating it if it does not exist."""
    raw = warehouse.raw(feed.name)
    raw.create(StructType([*feed.schema, *schemas.PROVENANCE]))
    ensure_history_views(warehouse, feed)
    return raw


def staged_history(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Apply the feed's staging model to its raw history, keeping `poll_id` and `poll_valid`."""
    return feed.staging(warehouse.raw(feed.name).read(), "poll_id", "poll_valid")


def import_history(
    warehouse: Warehouse,
    feed: Feed,
    rows: DataFrame,
    required: tuple[str, ...] | None = None,
) -> None:
    """Import exported rows with their original IDs, skipping existing rows. Run this before loading polls.

    Rows with a null in a `required` column (default: `feed.required`) are quarantined with that column's name.
    """
    raw = open_history(warehouse, feed)
    required = feed.required if required is None else required
    checked_df = rows.withColumns(
        {
            "ingested_date": utc_date("ingested_at"),
            "column_at_fault": first_null_column(required),
        }
    )
    if required:
        quarantine = warehouse.set_aside(feed.name)
        invalid_df = checked_df.filter("column_at_fault IS NOT NULL")
        quarantine.append(
            invalid_df.join(quarantine.read(), "id", "left_anti")
            if quarantine.exists
            else invalid_df
        )
    valid_df = checked_df.filter("column_at_fault IS NULL").withColumns(
        {"poll_id": lit(None), "poll_valid": lit(None)}
    )
    _append_imported(raw, valid_df)


def import_summary(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return per-date counts of loaded rows, quarantined rows and ingestion timestamps, plus the maximum loaded ID."""
    loaded_df = (
        warehouse.raw(feed.name).read().select("ingested_date", "ingested_at", "id")
    )
    quarantined_df = (
        warehouse.set_aside(feed.name).read().select("ingested_date", "column_at_fault")
    )
    return (
        union_all([loaded_df, quarantined_df])
        .groupBy("ingested_date")
        .agg(
            count("id").alias("rows_loaded"),
            count("column_at_fault").alias("rows_set_aside"),
            count_distinct("ingested_at").alias("batches"),
            F.max("id").alias("last_id"),
        )
    )


def load_polls(
    warehouse: Warehouse, feed: Feed, responses_df: DataFrame
) -> Counter[str]:
    """Append the accepted polls in `responses_df` to raw history and record every poll in the ledger.

    Returns counts of 'valid', 'invalid' and 'rejected' polls, and of inserted 'rows'.
    The load is idempotent: polls already in the ledger are skipped. Raw rows are committed before the
    ledger and are not inserted twice, so a load interrupted between the two commits is completed by the next.
    Response bodies are parsed only if at least one poll is new.
    """
    raw = open_history(warehouse, feed)
    ledger = warehouse.ledger(feed.name)
    progress = LoadProgress.of(raw)
    max_copies = None
    recorded_count = 0
    if ledger.exists:
        metadata_df = checkpoint(extract_poll_metadata(responses_df))
        poll_stats = figures(
            metadata_df,
            polls="count(*)",
            copies="max(copies)",
            earliest=F.min(utc_date("polled_at")),
        )
        # Prune older ledger partitions: a poll cannot be recorded under a date earlier than its responses.
        if ledger_dates := ledger.dates_from(poll_stats.earliest):
            recorded_count = metadata_df.join(
                ledger.read(ledger_dates), "poll_id", "left_semi"
            ).count()
        if recorded_count == poll_stats.polls:
            return Counter()
        max_copies = poll_stats.copies

    entries_df = checkpoint(entries_of(feed, responses_df, max_copies))
    batch_df = summarise_polls(feed, entries_df).withColumn(
        "polled_date", utc_date("polled_at")
    )
    batch_df = checkpoint(
        _with_is_new(batch_df, ledger.read(ledger_dates))
        if recorded_count
        else batch_df.withColumn("is_new", lit(True))
    )
    polls_df = batch_df.filter("is_new").drop("is_new")
    batch_stats = figures(
        batch_df,
        entries="coalesce(sum(entries), 0)",
        earliest="min(polled_date)",
        start="unix_micros(min(first_row_at) FILTER (WHERE is_new))",
        dates="collect_set(polled_date) FILTER (WHERE is_new)",
    )
    if ledger.exists and not batch_stats.dates:
        return Counter()

    history_start = _min_non_null(progress.history_start, batch_stats.start)
    polls_df = validate_polls(feed, polls_df, from_micros(history_start))
    counts, latest_valid = _log_poll_outcomes(feed, polls_df)
    flagged_polls_df = polls_df.filter("outcome <> 'valid'")
    completed_loads = ledger.marks.get("loads", 0)
    dates_to_scan = {
        day
        for day in raw.dates_from(_date_from_micros(batch_stats.start))
        if day <= max(batch_stats.dates)
    }
    if completed_loads == progress.loads:
        # No load was interrupted, so dates already checked against the ledger contain no unrecorded polls.
        dates_to_scan -= raw.dates_from(batch_stats.earliest)
    if progress.loads and (dates_to_scan or recorded_count):
        pending_df = polls_df.join(
            raw.read(dates_to_scan).select("poll_id").distinct(), "poll_id", "left_anti"
        )
        outcomes_df = batch_df.select("poll_id").join(
            pending_df.select("poll_id", "outcome"), "poll_id", "left"
        )
        flagged_polls_df = checkpoint(
            outcomes_df.fillna("stored").filter("outcome <> 'valid'")
        )
    raw_df = build_raw_rows(
        entries_df, flagged_polls_df, progress.last_id, batch_stats.entries
    )
    new_progress = progress.after_load(
        batch_stats.entries * NUM_BUCKETS, batch_stats.start, latest_valid
    )
    raw.append(
        raw_df.withColumn("ingested_date", utc_date("ingested_at")),
        asdict(new_progress),
    )

    dates_to_replace = set(batch_stats.dates)
    if history_start != ledger.marks.get("history_start"):
        # A late-arriving poll moved the start of history earlier, so subsequent polls must be revalidated.
        dates_to_replace |= ledger.dates_from(_date_from_micros(history_start))
    if dates_to_replace & ledger.dates():
        polls_df = union_all(
            [
                polls_df,
                validate_polls(
                    feed, ledger.read(dates_to_replace), from_micros(history_start)
                ),
            ]
        )
    ledger.replace(
        dates_to_replace,
        polls_df,
        {"history_start": history_start, "loads": completed_loads + 1},
    )
    return counts


def _with_is_new(polls: DataFrame, ledger_df: DataFrame) -> DataFrame:
    recorded_df = (
        ledger_df.select("poll_id").distinct().withColumn("is_new", lit(False))
    )
    return polls.join(recorded_df, "poll_id", "left").fillna(True, "is_new")


def _append_imported(raw: Table, rows: DataFrame) -> None:
    """Append imported rows to the raw table, avoiding a shuffle or sort where possible.

    An export in insertion order is already clustered by date and needs no shuffle. If a task reads more dates
    than its open file limit, the dates are written in batches to avoid a sort. If the session's limit is too
    low for that, large tasks are first range-partitioned into about `ROWS_PER_SORT` rows each.
    """
    bounds_exprs = {
        "first_id": "min(id)",
        "last_id": "max(id)",
        "start": "unix_micros(min(ingested_at))",
    }
    file_stats_df = rows.groupBy(
        spark_partition_id().alias("task"), "ingested_date"
    ).agg(*alias_expressions(bounds_exprs | {"size": "count(*)"}))
    task_window = "OVER (PARTITION BY task)"
    stats = figures(
        file_stats_df.selectExpr(
            "*",
            f"count(*) {task_window} AS files_of_task",
            f"sum(size) {task_window} AS rows_of_task",
        ),
        first_id="min(first_id)",
        last_id="max(last_id)",
        start="min(start)",
        files="count(*)",
        fewest_files="count(DISTINCT task) + count(DISTINCT ingested_date)",
        files_of_task="max(files_of_task)",
        rows="sum(size)",
        rows_of_task="max(rows_of_task)",
        dates="sort_array(collect_set(ingested_date))",
    )
    if not stats.files:
        return
    progress = LoadProgress.of(raw)
    needs_rebalance = stats.files > _MAX_DATE_SCATTER * stats.fewest_files
    if raw.folders() and stats.first_id <= progress.last_id:
        imported_df = raw.read(distinct_dates(rows, "ingested_date")).filter(
            "poll_id IS NULL"
        )
        rows = rows.join(imported_df, "id", "left_anti")
        needs_rebalance = True
        if progress.loads and not rows.filter(col("id") <= progress.last_id).isEmpty():
            raise ValueError(
                f"{raw.name}: ids up to {progress.last_id} may have been given to polled rows"
            )
    needs_sort = files_per_task(raw.spark) < min(stats.files_of_task, FILES_PER_TASK)
    if needs_sort and not needs_rebalance and stats.rows_of_task > ROWS_PER_SORT:
        rows = rows.repartitionByRange(
            ceil(stats.rows / ROWS_PER_SORT), "ingested_date", "id"
        )
    is_single_write = (
        needs_rebalance or needs_sort or stats.files_of_task <= FILES_PER_TASK
    )
    split_dates = (
        [] if is_single_write else [None, *stats.dates][FILES_PER_TASK::FILES_PER_TASK]
    )
    raw.append(
        rows,
        asdict(progress.after_import(stats.last_id, stats.start)),
        rebalance=needs_rebalance,
        cuts=split_dates,
    )


def _log_poll_outcomes(feed: Feed, polls: DataFrame) -> tuple[Counter[str], int | None]:
    """Log poll counts by outcome. Return the poll and row counts, and the timestamp of the latest valid poll."""
    count_exprs = {
        outcome: f"count_if(outcome = '{outcome}')"
        for outcome in ("valid", "invalid", "rejected")
    }
    count_exprs["rows"] = "coalesce(sum(rows_inserted), 0)"
    stats = figures(
        polls,
        latest_valid="unix_micros(max(polled_at) FILTER (WHERE outcome = 'valid'))",
        **count_exprs,
    )
    level = logging.WARNING if stats.invalid or stats.rejected else logging.INFO
    message = (
        "%s: %d valid, %d invalid and %d rejected polls; the ledger has the reasons"
    )
    log.log(level, message, feed.name, stats.valid, stats.invalid, stats.rejected)
    return Counter({name: stats[name] for name in count_exprs}), stats.latest_valid


def _date_from_micros(micros: int | None) -> date | None:
    return None if micros is None else from_micros(micros).date()


def _min_non_null(*values: int | None) -> int | None:
    return min((value for value in values if value is not None), default=None)


def _max_non_null(*values: int | None) -> int | None:
    return max((value for value in values if value is not None), default=None)
