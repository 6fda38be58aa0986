"""Patterns in line severity by hour, day and week.

Readings are pre-aggregated to one row per line and hour or date, so the size of each per-line window
partition is bounded by the time range, regardless of how many readings the line has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    from_utc_timestamp,
    lag,
    lit,
    trunc,
    unix_date,
)

from linepulse.functions.clock import (
    HOUR,
    micros_between,
    bucket_index,
    utc_date,
    utc_hour_of_day,
)
from linepulse.functions.scores import DEFAULT_SCORING, Scoring
from linepulse.operators.ranking import with_rank
from linepulse.operators.trailing import with_trailing_moments
from linepulse.session import checkpoint

LOCAL_ZONE = "Europe/London"


def severity_totals(
    readings: DataFrame, *group_cols: Column | str, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Count total and disrupted readings and sum their severity, grouped by line and `group_cols`."""
    return readings.groupBy("line_id", *group_cols).agg(
        count("*").alias("readings"),
        count_if(scoring.is_disrupted(col("status_severity"))).alias(
            "disrupted_readings"
        ),
        F.sum("status_severity").alias("severity_total"),
    )


def band_transitions(
    readings: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Count each line's service band transitions between consecutive clock hours."""
    line_window = Window.partitionBy("line_id").orderBy("ingested_hour")
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("line_id", "from_status")
    )
    return (
        severity_totals(readings, "ingested_hour")
        .withColumn(
            "score", scoring.health_score(col("severity_total"), col("readings"))
        )
        .withColumn("to_status", scoring.service_band(col("score")))
        .withColumns(
            {
                "from_status": lag("to_status").over(line_window),
                "since": lag("ingested_hour").over(line_window),
            }
        )
        .filter(micros_between("since", "ingested_hour") == HOUR)
        .groupBy("line_id", "from_status", "to_status")
        .agg(count("*").alias("transitions"))
        .withColumn("share", col("transitions") / outgoing_total)
    )


def rolling_health(
    readings: DataFrame, days: int = 7, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Compute each line's health score over a rolling window of `days` calendar days and rank lines per date."""
    window = (
        Window.partitionBy("line_id")
        .orderBy(unix_date("ingested_date"))
        .rangeBetween(1 - days, 0)
    )
    totals = severity_totals(readings, "ingested_date", scoring=scoring).select(
        "line_id",
        col("ingested_date").alias("trend_date"),
        count("*").over(window).alias("days_observed"),
        *(
            F.sum(name).over(window).alias(name)
            for name in ("readings", "disrupted_readings", "severity_total")
        ),
    )
    scored = totals.withColumn(
        "health_score", scoring.health_score(col("severity_total"), col("readings"))
    )
    return with_rank(
        checkpoint(scored.drop("severity_total")),
        "health_rank",
        "health_score",
        within=["trend_date"],
    )


def by_local_hour(
    readings: DataFrame, zone: str = LOCAL_ZONE, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Aggregate severity by local weekday (1 is Monday) and hour in `zone`, accounting for daylight saving time."""
    local_readings = readings.withColumn(
        "wall_clock", from_utc_timestamp("ingested_at", zone)
    )
    weekday = (F.weekday(utc_date("wall_clock")) + 1).alias("local_weekday")
    totals = severity_totals(
        local_readings,
        weekday,
        utc_hour_of_day("wall_clock").alias("local_hour"),
        scoring=scoring,
    )
    return totals.withColumn("avg_severity", _mean_severity()).drop("severity_total")


def anomalies(
    readings: DataFrame,
    lookback_hours: int = 168,
    min_hours: int = 12,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return line-hours whose mean severity has a z-score above `z_threshold` against the prior `lookback_hours`."""
    hourly = severity_totals(readings, "ingested_hour").withColumns(
        {"avg_severity": _mean_severity(), "hour": bucket_index("ingested_hour", HOUR)}
    )
    scored = with_trailing_moments(
        hourly, ["line_id"], "hour", "avg_severity", lookback_hours
    ).selectExpr(
        "line_id",
        "ingested_hour",
        "avg_severity",
        "moments.size AS baseline_hours",
        "moments.mean AS baseline_mean",
        "moments.stddev AS baseline_stddev",
        "(avg_severity - moments.mean) / moments.stddev AS z_score",
    )
    return scored.filter(
        (col("baseline_hours") >= min_hours) & (col("z_score") > z_threshold)
    )


def disruption_rollup(
    readings: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Aggregate disrupted readings by line, week and category with all subtotals; null means "all".

    A cube with two distinct counts would expand each row 24 times. Each line-hour belongs to exactly
    one line and week, so its count is additive across those dimensions. This allows rolling up one
    dimension at a time, each step aggregating the smaller output of the previous one.
    """

    def explode_with_subtotal(column: Column | str) -> Column:
        return explode(array(column, lit(None)))

    sums = [F.sum(name).alias(name) for name in ("readings", "severity_total")]
    disrupted = readings.filter(scoring.is_disrupted(col("status_severity")))
    categorised = disrupted.withColumn(
        "category", explode_with_subtotal("disruption_category")
    )
    line_hours = severity_totals(categorised, "ingested_hour", "category")
    return (
        line_hours.withColumn(
            "week_start",
            explode_with_subtotal(trunc(utc_date("ingested_hour"), "week")),
        )
        .groupBy("line_id", "week_start", "category")
        .agg(*sums, count("*").alias("hours"))
        .withColumn("line_id", explode_with_subtotal("line_id"))
        .groupBy("line_id", "week_start", "category")
        .agg(
            F.sum("readings").alias("disrupted_readings"),
            count("*").alias("lines_affected"),
            F.sum("hours").alias("disrupted_line_hours"),
            (F.sum("severity_total") / F.sum("readings")).alias("avg_severity"),
        )
    )


def _mean_severity() -> Column:
    return col("severity_total") / col("readings")
