"""Data quality audits of raw history: gaps, duplicates, inconsistent labels and layer reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lead,
    length,
    lit,
    when,
)

from linepulse.functions.clock import (
    MINUTE,
    micros_between,
    seconds_between,
    bucket_index,
    utc_date,
)
from linepulse.functions.scores import DEFAULT_SCORING, Scoring
from linepulse.functions.text import clean_id
from linepulse.models import marts, staging
from linepulse.operators.frames import alias_expressions, union_all, union_with_label
from linepulse.operators.joins import MAX_BROADCAST_BYTES, fits_broadcast, lookup_join
from linepulse.session import checkpoint

# Per-feed conditions under which staging drops a raw row: (null key, invalid value). A null key takes precedence.
_DROP_REASONS = {
    "line_status": ("line_id IS NULL", "status_severity IS NULL"),
    "line_arrivals": (
        "line_id IS NULL OR station_id IS NULL",
        "time_to_station IS NULL OR time_to_station <= 0",
    ),
    "station_disruptions": ("station_id IS NULL", "false"),
}


def collapse_copies(raw: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only by id, keeping the lowest id and recording the row count in `copies`."""
    dedup_columns = [column for column in raw.columns if column != "id"]
    deduplicated = raw.groupBy(*dedup_columns).agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    return deduplicated.select(*raw.columns, "copies")


def deduplicate_sparse(
    raw: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Deduplicate like `collapse_copies`, with far less shuffle when most polls have no duplicates.

    Duplicates share a timestamp and a hash, so full rows are compared only for timestamps with a repeated hash.
    Falls back to comparing all rows if those timestamps cannot be broadcast within `max_bytes`.
    """
    hash_counts = raw.groupBy("ingested_at", F.hash(*raw.drop("id").columns)).count()
    candidates = checkpoint(
        hash_counts.filter("count > 1")
        .select(col("ingested_at").alias("_suspect"))
        .distinct()
    )
    if not fits_broadcast(candidates, max_bytes):
        return collapse_copies(raw)
    candidates = broadcast(candidates)
    join_condition = expr("ingested_at <=> _suspect")
    unique_rows = raw.join(candidates, join_condition, "anti").withColumn(
        "copies", lit(1)
    )
    return collapse_copies(raw.join(candidates, join_condition, "semi")).unionByName(
        unique_rows
    )


def feed_gaps(readings: DataFrame, max_gap_micros: int = 20 * MINUTE) -> DataFrame:
    """Find gaps longer than `max_gap_micros` in each line's readings. `gap_end` is null for an ongoing gap.

    A gap cannot fit inside a time bucket of that length, so only each bucket's min and max timestamps are sorted.
    The size of each line's window partition is therefore bounded by the time span, not the row count.
    """
    buckets = checkpoint(
        readings.groupBy(
            "line_id", bucket_index("ingested_at", max_gap_micros).alias("slot")
        ).agg(
            F.min("ingested_at").alias("first_at"),
            F.max("ingested_at").alias("gap_start"),
        )
    )
    effective_end = coalesce("gap_end", buckets.agg(F.max("gap_start")).scalar())
    return (
        buckets.withColumn(
            "gap_end",
            lead("first_at").over(Window.partitionBy("line_id").orderBy("slot")),
        )
        .filter(micros_between("gap_start", effective_end) > max_gap_micros)
        .select(
            "line_id",
            "gap_start",
            "gap_end",
            seconds_between("gap_start", effective_end).alias("gap_seconds"),
        )
    )


def severity_labels(
    staged_status: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Count readings per severity and label. `label_conflict` flags labels scored as both disrupted and not."""
    label_window = Window.partitionBy("status_description")
    is_disrupted = scoring.is_disrupted(col("status_severity"))
    return (
        staged_status.groupBy("status_severity", "status_description")
        .agg(
            count("*").alias("readings"), count_distinct("line_id").alias("line_count")
        )
        .withColumns(
            {
                "counts_as_disrupted": is_disrupted,
                "share_of_label": col("readings")
                / F.sum("readings").over(label_window),
                "label_conflict": F.min(is_disrupted).over(label_window)
                != F.max(is_disrupted).over(label_window),
            }
        )
    )


def suspect_station_names(
    raw_disruptions: DataFrame, station_names: DataFrame
) -> DataFrame:
    """Find stations with multiple names, advisory text as a name, or a name that differs from the reference table."""
    name = col("station_name")
    name_counts = (
        staging.station_disruptions(raw_disruptions, "station_name")
        .groupBy("station_id", "station_name")
        .agg(
            count("*").alias("rows"),
            count_if((name != "") & (name == col("description"))).alias("advisories"),
        )
    )
    reference = station_names.groupBy(clean_id("station_id").alias("station_id")).agg(
        F.min(name).alias("listed_name")
    )
    is_mismatch = col("listed_name").isNotNull() & ~name.eqNullSafe(col("listed_name"))
    return (
        lookup_join(name_counts, reference, ["station_id"], spread_by="station_name")
        .groupBy("station_id")
        .agg(
            F.sum("rows").alias("notices"),
            count(name).alias("distinct_names"),
            F.sum("advisories").alias("advisory_rows"),
            F.min("listed_name").alias("listed_name"),
            F.sum(when(is_mismatch, col("rows")).otherwise(0)).alias("mismatch_rows"),
            F.max(length(name)).alias("longest_name"),
        )
        .filter("distinct_names > 1 OR advisory_rows > 0 OR mismatch_rows > 0")
    )


def reconcile_layers(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile row counts per feed and date. Each layer is counted independently to expose data loss."""
    mart_counts = {
        "line_status": marts.LINE_PERFORMANCE.build(
            histories["line_status"]
        ).selectExpr("ingested_date", "status_readings AS mart_rows_covered"),
        "station_disruptions": marts.station_daily_disruptions(
            histories["station_disruptions"]
        ).selectExpr(
            "disruption_date AS ingested_date", "daily_disruptions AS mart_rows_covered"
        ),
    }

    def aggregate_by_date(
        df: DataFrame, timestamp_column: str, **aggregations: str
    ) -> DataFrame:
        return df.groupBy(utc_date(timestamp_column).alias("ingested_date")).agg(
            *alias_expressions(aggregations)
        )

    def count_raw(feed: str) -> DataFrame:
        null_key, invalid_value = _DROP_REASONS[feed]
        return aggregate_by_date(
            histories[feed],
            "ingested_at",
            raw_rows="count(*)",
            dropped_null_key=f"count_if({null_key})",
            dropped_value=f"count_if(NOT ({null_key}) AND ({invalid_value}))",
        )

    def count_staged(feed: str) -> DataFrame:
        return aggregate_by_date(
            staging.MODELS[feed](histories[feed]), "_loaded_at", staged_rows="count(*)"
        )

    layers = [
        {feed: count_raw(feed) for feed in histories},
        {feed: count_staged(feed) for feed in histories},
        mart_counts,
    ]
    count_columns = [
        "raw_rows",
        "dropped_null_key",
        "dropped_value",
        "staged_rows",
        "mart_rows_covered",
    ]
    return (
        union_all(union_with_label(layer, "feed") for layer in layers)
        .groupBy("feed", "ingested_date")
        .agg(
            *(coalesce(F.sum(column), lit(0)).alias(column) for column in count_columns)
        )
        .withColumn(
            "mart_rows_covered",
            when(col("feed").isin(*mart_counts), col("mart_rows_covered")),
        )
    )
