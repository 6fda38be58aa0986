"""Raw history maintenance: compaction, retention and station name backfill.

Each job rewrites only the affected date partitions, and the old files stay readable until the new ones
are committed. Tables do not support concurrent writers, so run these jobs between a feed's runs.
"""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower

from linepulse.models.marts import STATION_RELIABILITY
from linepulse.operators.frames import distinct_dates, collect_timestamp, union_all
from linepulse.operators.joins import fits_broadcast, lookup_join
from linepulse.plans.incremental import rebuild_mart
from linepulse.session import checkpoint, map_concurrently
from linepulse.sources.table import PartitionDate, Table
from linepulse.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 256 * 2**20
RETENTION_DAYS = 90


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact partitions with more files than their size requires; return `files_before` and `files_after` per date.

    Files are coalesced without a shuffle. Each partition is committed as it finishes, so an
    interrupted run keeps its progress.
    """
    files_before_df = table.files()
    partition_stats = (
        files_before_df.groupBy(table.date_column)
        .agg(count("*"), F.sum("length"))
        .collect()
    )
    target_file_counts = {
        day: target_count
        for day, file_count, size in partition_stats
        if file_count > (target_count := ceil(size / target_file_bytes))
    }

    def compact_partition(day: PartitionDate) -> None:
        table.rewrite(day, table.read([day]).coalesce(target_file_counts[day]))

    map_concurrently(table.spark, compact_partition, target_file_counts)
    listings = {"files_before": files_before_df, "files_after": table.files()}
    files_df = union_all(
        listing_df.withColumnRenamed("length", name)
        for name, listing_df in listings.items()
    )
    return files_df.groupBy(table.date_column).agg(
        *(count(name).alias(name) for name in listings)
    )


def latest_ingested_at(raw_tables: Iterable[Table]) -> datetime | None:
    """Return the latest `ingested_at` across the raw tables, if any, reading only the latest partition of each."""
    latest_partitions = (
        table.read(sorted(table.dates() - {None})[-1:]) for table in raw_tables
    )
    return collect_timestamp(union_all(latest_partitions), F.max("ingested_at"))


def apply_retention(
    raw_table: Table, as_of: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Delete rows ingested more than `days` before `as_of`, and return before and after row counts per date.

    Rows with a null date are kept. Only the partition containing the cutoff is rewritten; earlier
    partitions are dropped.
    """
    cutoff = as_of.astimezone(UTC) - timedelta(days=days)
    before_df = raw_table.read().select("ingested_date", lit(True).alias("was_stored"))
    expired_dates = {day for day in raw_table.dates() if day and day < cutoff.date()}
    raw_table.rewrite(
        cutoff.date(),
        raw_table.read([cutoff.date()]).filter(col("ingested_at") >= cutoff),
        dropping=expired_dates,
    )
    after_df = raw_table.read().select(
        "ingested_date", "ingested_at", lit(True).alias("is_stored")
    )
    return (
        union_all([before_df, after_df])
        .groupBy("ingested_date")
        .agg(
            count("was_stored").alias("rows_before"),
            (count("was_stored") - count("is_stored")).alias("rows_deleted"),
            count("is_stored").alias("rows_kept"),
            F.min("ingested_at").alias("oldest_kept"),
        )
    )


def backfill_station_names(
    warehouse: Warehouse, station_names_df: DataFrame
) -> DataFrame:
    """Backfill station names in stored notices from the lookup table, then rebuild and return the station mart.

    Ids are matched case-insensitively but are not trimmed. If an id has several names, the one that sorts first is used.
    """
    raw_table = warehouse.raw(STATION_RELIABILITY.feed)
    join_key = lower("station_id").alias("code")
    lookup_df = checkpoint(
        station_names_df.groupBy(join_key).agg(
            F.min("station_name").alias("listed_name")
        )
    )
    stored_names_df = (
        raw_table.read()
        .select("ingested_date", join_key, "station_name")
        .distinct()
        .join(lookup_df, "code")
    )
    mismatched_df = checkpoint(
        stored_names_df.filter("station_name IS DISTINCT FROM listed_name").drop(
            "station_name"
        )
    )
    if affected_dates := distinct_dates(mismatched_df, "ingested_date"):
        correct_names_df = checkpoint(
            mismatched_df.select("code", "listed_name").distinct()
        )
        joined_df = lookup_join(
            raw_table.read(affected_dates).select("*", join_key),
            correct_names_df,
            ["code"],
            spread_by="id",
        )
        backfilled_df = joined_df.withColumn(
            "station_name", coalesce("listed_name", "station_name")
        )
        # A broadcast join keeps the rows grouped by date as they were read, so it needs no rebalance.
        raw_table.replace(
            affected_dates,
            backfilled_df,
            rebalance=not fits_broadcast(correct_names_df),
        )
    return rebuild_mart(warehouse, STATION_RELIABILITY)
