"""Line status history: point-in-time lookups, disruption episodes and availability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from linepulse.functions.clock import DAY, MINUTE, SECOND, seconds_between, bucket_index
from linepulse.functions.scores import DEFAULT_SCORING, Scoring
from linepulse.functions.text import clean_id
from linepulse.operators import timeline
from linepulse.operators.frames import top_row_per_key
from linepulse.operators.joins import lookup_join
from linepulse.session import checkpoint


def line_states(readings: DataFrame) -> DataFrame:
    """Return the maximum severity for each line and ingestion timestamp."""
    return readings.groupBy("line_id", "ingested_at").agg(
        F.max("status_severity").alias("status_severity")
    )


def status_as_of(
    lookups: DataFrame, readings: DataFrame, with_texts: bool = True
) -> DataFrame:
    """Join each lookup to its line's latest status at or before `asked_at`.

    Ties are broken by highest severity, then earliest insertion. Distinct lookup keys are first as-of
    joined to a status timestamp, so only the readings at those timestamps need to be ranked.
    Description and reason dominate the shuffle size, so disable `with_texts` if they are not needed.
    """
    cleaned_lookups = lookups.select(
        "lookup_id", clean_id("line_id").alias("line_id"), "asked_at"
    )
    lookup_key = ["line_id", "asked_at"]
    status_key = ["status_at", "line_id"]
    readings = readings.withColumnRenamed("ingested_at", "status_at")
    distinct_lookups = checkpoint(
        cleaned_lookups.select(*lookup_key).dropna().distinct()
    )
    matched = timeline.as_of(
        distinct_lookups,
        readings,
        ["line_id"],
        "asked_at",
        at="status_at",
        value="status_at",
    )
    matched = checkpoint(matched.withColumnRenamed("answer", "status_at").dropna())

    # Breaking ties between equally severe readings only affects the text columns.
    text_cols, tie_break_cols = (
        (["status_description", "disruption_reason"], ["id"])
        if with_texts
        else ([], [])
    )
    status_cols = ["status_severity", *text_cols]
    ordering = [col("status_severity"), *map(bitwise_not, tie_break_cols)]
    pruned_readings = readings.filter(
        timeline.matches_dates_in("status_at", matched, "status_at")
    )
    candidates = pruned_readings.select(
        *status_key, *tie_break_cols, *status_cols
    ).join(matched, status_key, "left_semi")
    statuses = top_row_per_key(candidates, status_key, ordering, entries=count("*"))
    matched_statuses = lookup_join(
        matched, checkpoint(statuses), status_key, spread_by="asked_at"
    )
    joined = lookup_join(
        cleaned_lookups, checkpoint(matched_statuses), lookup_key, spread_by="lookup_id"
    )
    return joined.select(
        *cleaned_lookups.columns,
        "status_at",
        coalesce("entries", lit(0)).alias("entries"),
        *status_cols
    )


def disruption_episodes(
    readings: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Group consecutive disrupted states into episodes. Only a normal state ends an episode; data gaps do not."""
    is_disrupted = scoring.is_disrupted(col("status_severity"))
    runs = timeline.runs(
        line_states(readings),
        ["line_id"],
        "ingested_at",
        is_disrupted,
        "status_severity",
    )
    return runs.filter("value").select(
        "line_id",
        col("first_at").alias("started_at"),
        col("last_at").alias("last_seen_at"),
        col("next_at").alias("recovered_at"),
        seconds_between("first_at", "next_at").alias("recovery_seconds"),
        col("instants").alias("polls"),
        col("peak").alias("peak_severity"),
    )


def daily_availability(
    readings: DataFrame, ttl: int = 15 * MINUTE, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Compute the percentage of observed time without disruption per line and UTC date.

    A state is valid until the next one, for at most `ttl`; time beyond that counts as unobserved.
    """
    start = unix_micros("ingested_at")
    spans = timeline.with_next(
        line_states(readings), ["line_id"], "ingested_at", ttl
    ).withColumn("until", coalesce(unix_micros("next.ingested_at"), start + ttl))
    days_spanned = sequence(
        bucket_index("ingested_at", DAY),
        bucket_index("timestamp_micros(until - 1)", DAY),
    )
    day_start = col("day") * DAY
    overlap_micros = least("until", day_start + DAY) - greatest(start, day_start)
    observed = F.sum(overlap_micros)
    disrupted = F.sum(
        when(scoring.is_disrupted(col("status_severity")), overlap_micros).otherwise(0)
    )
    return (
        spans.withColumn("day", explode(days_spanned))
        .groupBy(
            "line_id", date_from_unix_date(col("day").cast("int")).alias("service_date")
        )
        .agg(
            (observed / SECOND).alias("observed_seconds"),
            (disrupted / SECOND).alias("disrupted_seconds"),
            ((observed - disrupted) * 100 / observed).alias("availability_pct"),
        )
    )
