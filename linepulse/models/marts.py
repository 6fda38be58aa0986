"""The three marts: hourly line performance, daily disruption trends and station reliability.

Each is built in two steps. Raw rows are first aggregated into totals, which Spark combines on the map
side, so a hot line or station reaches the shuffle as a few rows per task. The mart is then
derived from the totals. Full builds, merges and streams differ only in where the totals come from.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    struct,
)

from linepulse.functions.scores import (
    DEFAULT_SCORING,
    Scoring,
    percentage,
    rounded_ratio,
)
from linepulse.functions.text import title_case
from linepulse.models import staging
from linepulse.models.totals import Totals
from linepulse.operators.ranking import with_rank
from linepulse.quality.checks import any_violation_sql
from linepulse.quality.declared import READING_PUBLISH_CHECKS

_SEVERITY_MEASURES = {
    "readings": F.sum,
    "disrupted": F.sum,
    "severity_total": F.sum,
    "worst": F.max,
    "best": F.min,
}

# The category is part of the key, so the distinct category count stays exact when totals are merged.
HOURLY_LINE_TOTALS = Totals(
    "hourly_line_totals",
    keys=(
        "line_id",
        "line_name",
        "ingested_hour",
        "ingested_date",
        "disruption_category",
    ),
    measures=_SEVERITY_MEASURES | {"failing": F.sum},
    date_column="ingested_date",
)
DAILY_LINE_TOTALS = Totals(
    "daily_line_totals",
    keys=("line_id", "line_name", "ingested_date", "disruption_category"),
    measures=_SEVERITY_MEASURES,
    date_column="ingested_date",
)
DAILY_STATION_TOTALS = Totals(
    "daily_station_totals",
    keys=("station_id", "station_name", "disruption_date"),
    measures={"notices": F.sum},
    date_column="disruption_date",
)


@dataclass(frozen=True)
class Mart:
    """Defines how a mart is derived from the raw history of `feed`.

    If `date_column` is set, the mart is partitioned by date, and each partition depends on that date's raw rows.
    If `looks_back_by` is set, rows also depend on the previous date with the same value in that column.
    Totals are repartitioned by the `gathered_by` columns, date first, so one shuffle serves every aggregation level.
    """

    name: str
    feed: str
    key: tuple[str, ...]
    date_column: str | None
    totals: Totals
    measure: Callable[[DataFrame, Scoring], DataFrame]
    finish: Callable[[DataFrame, Scoring], DataFrame]
    looks_back_by: str | None = None
    scoring: Scoring = DEFAULT_SCORING
    gathered_by: tuple[str, ...] = ()

    def totals_of(self, raw: DataFrame) -> DataFrame:
        return self.totals.combine(self.measure(raw, self.scoring))

    def from_totals(
        self, totals: DataFrame, partition_by_range: bool = False
    ) -> DataFrame:
        """Build the mart from totals. Range partitioning balances files by grouping small dates and splitting large ones."""
        if self.gathered_by:
            totals = (
                totals.repartitionByRange if partition_by_range else totals.repartition
            )(*self.gathered_by)
        return self.finish(totals, self.scoring)

    def build(self, raw: DataFrame) -> DataFrame:
        return self.from_totals(self.totals_of(raw))

    def refines(self, other: Self) -> bool:
        """Return whether this mart's totals can be rolled up to the coarser-grained totals of `other`."""
        return (
            (self.feed, self.measure, self.scoring)
            == (other.feed, other.measure, other.scoring)
            and set(other.totals.keys) < set(self.totals.keys)
            and other.totals.measures.items() <= self.totals.measures.items()
        )


def station_daily_disruptions(raw_disruptions: DataFrame) -> DataFrame:
    """Count notices, distinct types and distinct categories per station and date."""
    group_keys = DAILY_STATION_TOTALS.keys
    return (
        staging.station_disruptions(raw_disruptions)
        .groupBy(*group_keys, "disruption_type", "category")
        .agg(count("*").alias("notices"))
        .groupBy(*group_keys)
        .agg(
            F.sum("notices").alias("daily_disruptions"),
            count_distinct("disruption_type").alias("disruption_types"),
            count_distinct("category").alias("categories"),
        )
    )


def _build_reading_measures(raw_status: DataFrame, scoring: Scoring) -> DataFrame:
    # Title-casing names costs more than everything else combined, so defer it until after aggregation.
    severity = col("status_severity")
    return staging.line_status(raw_status, "line_name").withColumns(
        {
            "readings": lit(1),
            "disrupted": scoring.is_disrupted(severity).cast("int"),
            "severity_total": severity,
            "worst": severity,
            "best": severity,
            "failing": expr(any_violation_sql(READING_PUBLISH_CHECKS)).cast("int"),
        }
    )


def _build_notice_measures(raw_disruptions: DataFrame, _: Scoring) -> DataFrame:
    return staging.station_disruptions(raw_disruptions).withColumn("notices", lit(1))


def _aggregate_by_line_name(totals: DataFrame, *period_columns: str) -> DataFrame:
    """Roll up totals across categories, by line, title-cased name and period."""
    return totals.groupBy(
        "line_id", title_case("line_name").alias("line_name"), *period_columns
    ).agg(
        *DAILY_LINE_TOTALS.aggregates(),
        count_distinct("disruption_category").alias("categories")
    )


def _line_performance(totals: DataFrame, scoring: Scoring) -> DataFrame:
    hourly_df = _aggregate_by_line_name(totals, "ingested_hour", "ingested_date")
    total = col("severity_total")
    readings = col("readings")
    return hourly_df.select(
        "line_id",
        "line_name",
        "ingested_hour",
        "ingested_date",
        (total / readings).alias("avg_severity"),
        col("worst").alias("max_severity"),
        col("best").alias("min_severity"),
        readings.alias("status_readings"),
        col("disrupted").alias("disrupted_readings"),
        col("categories").alias("disruption_types"),
        scoring.health_score(total, readings).alias("health_score"),
        percentage(col("disrupted"), readings).alias("disruption_rate_pct"),
    ).withColumn("service_status", scoring.service_band(col("health_score")))


def _disruption_trends(totals: DataFrame, _: Scoring) -> DataFrame:
    # The window processes one row per date and name, however many readings the line has.
    daily_df = _aggregate_by_line_name(totals, "ingested_date")
    line_window = Window.partitionBy("line_id").orderBy(
        asc_nulls_last("ingested_date"), "line_name"
    )
    total = col("severity_total")
    readings = col("readings")
    prev_total = col("before.severity_total")
    prev_readings = col("before.readings")
    # Subtract the means over a common denominator. Use decimals because the products can overflow 64 bits.
    weight = readings.cast("decimal(16)")
    prev_weight = prev_readings.cast("decimal(16)")
    change = rounded_ratio(
        total * prev_weight - prev_total * weight, weight * prev_weight, 2
    )
    return daily_df.withColumn(
        "before", lag(struct(total, readings)).over(line_window)
    ).select(
        col("ingested_date").alias("trend_date"),
        "line_id",
        "line_name",
        readings.alias("total_readings"),
        rounded_ratio(total, readings, 2).alias("avg_severity"),
        col("worst").alias("peak_severity"),
        col("disrupted").alias("disrupted_readings"),
        col("categories").alias("unique_categories"),
        percentage(col("disrupted"), readings).alias("disruption_rate_pct"),
        (prev_total / prev_readings).alias("prev_day_severity"),
        change.alias("severity_change"),
    )


def _station_reliability(totals: DataFrame, scoring: Scoring) -> DataFrame:
    stations_df = totals.groupBy("station_id", "station_name").agg(
        count("disruption_date").alias("days_with_disruptions"),
        F.sum("notices").alias("total_disruptions"),
        rounded_ratio(F.sum("notices"), count("*"), 2).alias("avg_daily_disruptions"),
        F.max("notices").alias("max_daily_disruptions"),
    )
    ranked_df = with_rank(stations_df, "disruption_rank", "total_disruptions")
    return ranked_df.withColumn(
        "reliability_grade", scoring.reliability_grade(col("total_disruptions"))
    )


LINE_PERFORMANCE = Mart(
    "mart_line_performance",
    feed="line_status",
    key=("line_id", "line_name", "ingested_hour"),
    date_column="ingested_date",
    totals=HOURLY_LINE_TOTALS,
    measure=_build_reading_measures,
    finish=_line_performance,
    gathered_by=("ingested_date", "line_id", "ingested_hour"),
)
DISRUPTION_TRENDS = Mart(
    "mart_disruption_trends",
    feed="line_status",
    key=("trend_date", "line_id", "line_name"),
    date_column="trend_date",
    totals=DAILY_LINE_TOTALS,
    measure=_build_reading_measures,
    finish=_disruption_trends,
    looks_back_by="line_id",
    gathered_by=("ingested_date", "line_id"),
)
STATION_RELIABILITY = Mart(
    "mart_station_reliability",
    feed="station_disruptions",
    key=("station_id", "station_name"),
    date_column=None,
    totals=DAILY_STATION_TOTALS,
    measure=_build_notice_measures,
    finish=_station_reliability,
)

MARTS = {
    mart.name: mart
    for mart in (LINE_PERFORMANCE, STATION_RELIABILITY, DISRUPTION_TRENDS)
}
