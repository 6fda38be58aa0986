"""Arrival prediction metrics: wait times, headways and prediction drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    when,
)

from linepulse.analysis.line_history import line_states
from linepulse.functions.clock import (
    MINUTE,
    micros_between,
    seconds_between,
    bucket_index,
    utc_date,
)
from linepulse.functions.scores import DEFAULT_SCORING, Scoring
from linepulse.operators import timeline

# Polled data expires after the polling interval plus a five-minute grace period.
STATUS_TTL = 20 * MINUTE
PREDICTION_TTL = 20 * MINUTE
NOTICE_TTL = 35 * MINUTE

# Identifies a vehicle's upcoming arrival at a station.
ARRIVAL_KEY = ("line_id", "vehicle_id", "station_id", "destination_id")


def with_severity_as_of(
    polls: DataFrame, readings: DataFrame, time_col: str, ttl: int = STATUS_TTL
) -> DataFrame:
    """As-of join `status_severity` onto distinct (`line_id`, `time_col`) rows; null if no state is within `ttl`."""
    states = line_states(readings)
    matched = timeline.as_of_within(
        polls, states, ["line_id"], time_col, "ingested_at", "status_severity", ttl
    )
    return matched.withColumnRenamed("answer", "status_severity")


def waits_by_line_state(
    predictions: DataFrame, readings: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Aggregate predicted wait times by line and state (disrupted, normal or unknown).

    All predictions for a line in one poll share a status, so they are pre-aggregated before the join.
    """
    wait = col("time_to_station_seconds")
    per_poll = predictions.groupBy("line_id", "ingested_at").agg(
        count("*").alias("predictions"),
        F.sum(wait).alias("wait_total"),
        F.max(wait).alias("longest"),
    )
    matched = with_severity_as_of(per_poll, readings, "ingested_at")
    is_disrupted = scoring.is_disrupted(col("status_severity"))
    state = (
        when(is_disrupted, "disrupted")
        .when(~is_disrupted, "normal")
        .otherwise("unknown")
    )
    return matched.groupBy("line_id", state.alias("line_state")).agg(
        F.sum("predictions").alias("predictions"),
        (F.sum("wait_total") / F.sum("predictions")).alias("avg_wait_seconds"),
        F.max("longest").alias("max_wait_seconds"),
    )


def exposure_to_notices(
    predictions: DataFrame, notices: DataFrame, ttl: int = NOTICE_TTL
) -> DataFrame:
    """Count predictions per line and date whose station had a notice within the preceding `ttl`.

    With time buckets of width `ttl`, only two notices need checking: the first in the prediction's
    bucket and the last in the previous bucket. Each prediction therefore joins at most one row, and
    including the bucket in the join key reduces skew from hub stations.
    """
    ingested_at = col("ingested_at")
    time_bucket = bucket_index("ingested_at", ttl)
    notice_bounds = (
        notices.filter(col("station_id") != "")
        .withColumn("slot", explode(array(time_bucket, time_bucket + 1)))
        .groupBy("station_id", "slot")
        .agg(
            F.min(when(col("slot") == time_bucket, ingested_at)).alias("first_within"),
            F.max(when(col("slot") != time_bucket, ingested_at)).alias("last_before"),
        )
    )
    is_affected = (col("first_within") <= ingested_at) | (
        micros_between("last_before", ingested_at) <= ttl
    )
    return (
        predictions.groupBy("line_id", "station_id", "ingested_at")
        .agg(count("*").alias("sent"))
        .withColumn("slot", time_bucket)
        .join(notice_bounds, ["station_id", "slot"], "left")
        .groupBy("line_id", utc_date("ingested_at").alias("service_date"))
        .agg(
            F.sum("sent").alias("predictions"),
            F.sum(when(is_affected, col("sent")).otherwise(0)).alias(
                "affected_predictions"
            ),
            count_distinct(when(is_affected, col("station_id"))).alias(
                "affected_stations"
            ),
        )
    )


def platform_headways(
    predictions: DataFrame, bunching_threshold: int = 60
) -> DataFrame:
    """Aggregate predicted headways per platform, counting those under `bunching_threshold` seconds as bunched.

    Each window partition is limited to the deduplicated vehicles for one platform in one poll.
    """
    platform_key = ["line_id", "station_id", "platform_name"]
    platform_window = Window.partitionBy("ingested_at", *platform_key).orderBy("due_in")
    headway = col("headway")
    return (
        predictions.filter((col("vehicle_id") != "") & (col("platform_name") != ""))
        .groupBy(*platform_key, "ingested_at", "vehicle_id")
        .agg(F.min("time_to_station_seconds").alias("due_in"))
        .withColumn("headway", col("due_in") - lag("due_in").over(platform_window))
        .filter(headway.isNotNull())
        .groupBy(*platform_key)
        .agg(
            count("*").alias("headways"),
            (F.sum(headway) / count("*")).alias("avg_headway_seconds"),
            F.max(headway).alias("max_headway_seconds"),
            count_if(headway < bunching_threshold).alias("bunched"),
        )
    )


def prediction_slip(predictions: DataFrame, max_gap: int = PREDICTION_TTL) -> DataFrame:
    """Compute the change in each expected arrival time between consecutive polls; positive means later."""
    is_trackable = (
        (col("vehicle_id") != "")
        & (col("destination_id") != "")
        & col("expected_arrival").isNotNull()
    )
    estimates = (
        predictions.filter(is_trackable)
        .groupBy(*ARRIVAL_KEY, "ingested_at")
        .agg(F.min("expected_arrival").alias("expected_arrival"))
    )
    revised = timeline.with_next(
        estimates, ARRIVAL_KEY, "ingested_at", max_gap, ["expected_arrival"]
    )
    return revised.filter(col("next").isNotNull()).select(
        *ARRIVAL_KEY,
        col("ingested_at").alias("predicted_at"),
        col("next.ingested_at").alias("revised_at"),
        "expected_arrival",
        seconds_between("expected_arrival", "next.expected_arrival").alias(
            "slip_seconds"
        ),
    )
