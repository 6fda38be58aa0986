"""Views of the two line marts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    timestamp_micros,
    unix_date,
)

from linepulse.functions.clock import DAY, utc_hour_of_day
from linepulse.functions.scores import DEFAULT_SCORING, Scoring
from linepulse.models import staging
from linepulse.operators.joins import latest_rows_per_key
from linepulse.operators.ranking import with_position, with_rank


def latest_hour_per_line(raw_status: DataFrame) -> DataFrame:
    """The only raw rows that `latest_line_performance` depends on, for when no stored mart is at hand."""
    readings = staging.line_status(
        raw_status, *(column for column in raw_status.columns if column != "line_id")
    )
    return latest_rows_per_key(
        readings, ["line_id"], "ingested_hour", spread_by="id"
    ).select(*raw_status.columns)


def latest_line_performance(performance: DataFrame) -> DataFrame:
    """Return the latest hourly row for each line, breaking ties by line name descending.

    Spark applies the limit of one row per line before the shuffle as well as after.
    """
    recency_window = Window.partitionBy("line_id").orderBy(
        desc_nulls_last("ingested_hour"), desc("line_name")
    )
    return (
        performance.withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") == 1)
        .select(
            "line_id",
            "line_name",
            "avg_severity",
            "max_severity",
            "health_score",
            "service_status",
            "disruption_rate_pct",
            "ingested_hour",
        )
    )


def line_cards(latest_performance: DataFrame) -> DataFrame:
    """Build one dashboard card per line, ordered by name. Scores are rounded half-even to integers."""
    score = bround("health_score").cast("int").alias("score")
    cards = latest_performance.select(
        "line_id", "line_name", score, "service_status", "disruption_rate_pct"
    )
    return with_position(cards, "card_position", ["line_name", "line_id"])


def line_disruption_summary(trends: DataFrame) -> DataFrame:
    """Rank line names from most to least disrupted by the sum of their daily disruption rates."""
    # Sum as decimals so that equal totals tie regardless of partitioning.
    summary = trends.groupBy("line_name").agg(
        F.sum(col("disruption_rate_pct").cast("decimal(4,1)"))
        .cast("double")
        .alias("total_disruption_rate"),
        (
            F.sum(col("avg_severity").cast("decimal(12,2)")).cast("double") / count("*")
        ).alias("avg_severity"),
        F.max("peak_severity").alias("peak_severity"),
    )
    return with_position(
        summary, "chart_position", [desc("total_disruption_rate"), "line_name"]
    )


def severity_cells(performance: DataFrame) -> DataFrame:
    """Average the hourly mean severities per line name and UTC hour of day."""
    return (
        performance.filter(col("ingested_hour").isNotNull())
        .groupBy("line_name", utc_hour_of_day("ingested_hour").alias("hour_of_day"))
        .agg(avg("avg_severity").alias("avg_severity"))
    )


def severity_heatmap(performance: DataFrame) -> DataFrame:
    """Return `severity_cells` pivoted to one row per line name, with columns h00 to h23 (null if no data)."""
    hour_columns = [
        expr(f"avg(avg_severity) FILTER (WHERE hour_of_day = {hour}) AS h{hour:02d}")
        for hour in range(24)
    ]
    return (
        performance.filter(col("ingested_hour").isNotNull())
        .withColumn("hour_of_day", utc_hour_of_day("ingested_hour"))
        .groupBy("line_name")
        .agg(*hour_columns)
    )


def health_ranking(performance: DataFrame) -> DataFrame:
    """Rank every line-hour by health score, highest first."""
    scores = performance.select(
        "line_id", "line_name", "ingested_hour", "health_score", "service_status"
    )
    return with_rank(scores, "health_rank", "health_score")


def recent_disruptions(
    readings: DataFrame,
    as_of: date | None,
    days: int = 7,
    scoring: Scoring = DEFAULT_SCORING,
) -> DataFrame:
    """Count disrupted readings and days per line over the `days` UTC dates ending on `as_of`."""
    end_date = lit(as_of).cast("date")
    # Filters on the timestamp are pushed down to the Parquet scan; filters on a derived date would not be.
    end_micros = (unix_date(end_date) + 1) * DAY
    ingested_at = col("ingested_at")
    is_disrupted = scoring.is_disrupted(col("status_severity"))
    return (
        readings.filter(
            (ingested_at >= timestamp_micros(end_micros - days * DAY))
            & (ingested_at < timestamp_micros(end_micros))
        )
        .groupBy("line_id", "ingested_date")
        .agg(count("*").alias("readings"), count_if(is_disrupted).alias("disrupted"))
        .groupBy("line_id")
        .agg(
            end_date.alias("as_of"),
            F.sum("readings").alias("total_readings"),
            F.sum("disrupted").alias("disrupted_readings"),
            count_if(col("disrupted") > 0).alias("disrupted_days"),
        )
    )


def avg_severity_by_line(staged_status: DataFrame) -> DataFrame:
    """Compute each line's mean severity over all its readings."""
    return staged_status.groupBy("line_id").agg(
        count("*").alias("readings"),
        (F.sum("status_severity") / count("*")).alias("avg_severity"),
    )
