"""Queries that build the staging models and marts from a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from linepulse.models import marts, staging
from linepulse.sources.exports import read_export
from linepulse.sources.warehouse import Warehouse


def stg_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status readings with normalised ids and names, defaults for nulls, and the ingestion hour and date."""
    return staging.line_status(read_export(spark, data_dir, "line_status"))


def stg_line_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned predictions of upcoming arrivals, with the wait in minutes."""
    return staging.line_arrivals(read_export(spark, data_dir, "line_arrivals"))


def stg_station_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station notices with normalised ids, defaults for nulls, and the ingestion date and hour."""
    return staging.station_disruptions(
        read_export(spark, data_dir, "station_disruptions")
    )


def mart_line_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each line's hourly health score, disruption rate and service band."""
    return _materialise_mart(spark, data_dir, marts.LINE_PERFORMANCE)


def mart_station_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each station's disruption counts, rank and grade."""
    return _materialise_mart(spark, data_dir, marts.STATION_RELIABILITY)


def mart_disruption_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each line's daily severity, with the change since its previous observed day."""
    return _materialise_mart(spark, data_dir, marts.DISRUPTION_TRENDS)


def station_daily_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notices, distinct types and distinct categories per station and date."""
    return marts.station_daily_disruptions(
        read_export(spark, data_dir, "station_disruptions")
    )


def _materialise_mart(
    spark: SparkSession, data_dir: str, mart: marts.Mart
) -> DataFrame:
    """Write the mart to a scratch table and read it back. Totals are not stored, as nothing will be merged into it."""
    table = Warehouse.scratch(spark).mart(mart.name, mart.date_column)
    table.overwrite(mart.build(read_export(spark, data_dir, mart.feed)))
    return table.read()
