"""Serving views over a directory of exported tables.

Marts are computed on the fly, so Spark prunes them to the columns each view needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.models import staging
from linepulse.models.marts import (
    DISRUPTION_TRENDS,
    LINE_PERFORMANCE,
    STATION_RELIABILITY,
    Mart,
)
from linepulse.operators.frames import collect_timestamp
from linepulse.serving import lines, stations, volume
from linepulse.sources.exports import read_export, read_histories


def latest_line_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's health metrics for its latest hour."""
    latest_readings = lines.latest_hour_per_line(
        read_export(spark, data_dir, "line_status")
    )
    return lines.latest_line_performance(LINE_PERFORMANCE.build(latest_readings))


def line_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's name, rounded score, service status and disruption rate, ordered by name."""
    return lines.line_cards(latest_line_performance(spark, data_dir))


def line_disruption_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank line names from most to least disrupted over all days."""
    return lines.line_disruption_summary(
        _build_mart(spark, data_dir, DISRUPTION_TRENDS)
    )


def severity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean severity by line name and hour of day over the full history."""
    return lines.severity_heatmap(_build_mart(spark, data_dir, LINE_PERFORMANCE))


def severity_heatmap_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heatmap cells from each line's latest hour only."""
    return lines.severity_cells(latest_line_performance(spark, data_dir))


def health_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every line-hour by health score."""
    return lines.health_ranking(_build_mart(spark, data_dir, LINE_PERFORMANCE))


def disruptions_last_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count disruptions per line over the seven days ending on the date of the latest reading."""
    readings = staging.dated_readings(read_export(spark, data_dir, "line_status"))
    latest_timestamp = collect_timestamp(readings, F.max("ingested_at"))
    return lines.recent_disruptions(
        readings, latest_timestamp and latest_timestamp.date()
    )


def avg_severity_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's mean severity over its full history."""
    return lines.avg_severity_by_line(
        staging.line_status(read_export(spark, data_dir, "line_status"))
    )


def station_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stations, most disrupted first, in a stable order for pagination."""
    return stations.rank_stations(_build_mart(spark, data_dir, STATION_RELIABILITY))


def most_disrupted_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most disrupted stations."""
    return stations.most_disrupted(_build_mart(spark, data_dir, STATION_RELIABILITY))


def monitored_station_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade and rank every station in the reference table, including those with no disruptions."""
    staged_disruptions = staging.station_disruptions(
        read_export(spark, data_dir, "station_disruptions")
    )
    return stations.grade_monitored_stations(
        read_export(spark, data_dir, "station_names"), staged_disruptions
    )


def raw_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw status rows ingested per hour."""
    return volume.volume_by_hour(read_export(spark, data_dir, "line_status"))


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and ingestion time range of each feed's raw history."""
    return volume.row_counts(read_histories(spark, data_dir))


def _build_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    return mart.build(read_export(spark, data_dir, mart.feed))
