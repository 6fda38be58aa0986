"""Analysis inputs: the staged, timestamped rows of each exported history table."""

from pyspark.sql import DataFrame, SparkSession

from linepulse.models import staging
from linepulse.sources.exports import Tables, read_export


def read_readings(spark: SparkSession, data_dir: Tables) -> DataFrame:
    return staging.dated_readings(read_export(spark, data_dir, "line_status"))


def read_predictions(spark: SparkSession, data_dir: Tables) -> DataFrame:
    return staging.stage_timestamped_arrivals(
        read_export(spark, data_dir, "line_arrivals")
    )


def read_notices(spark: SparkSession, data_dir: Tables) -> DataFrame:
    return staging.stage_timestamped_disruptions(
        read_export(spark, data_dir, "station_disruptions")
    )
