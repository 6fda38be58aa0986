"""Readers for exported tables, each stored as `<name>.parquet` in a data directory."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from linepulse import schemas
from linepulse.sources.files import RECURSIVE_READ_OPTIONS

HISTORIES = ("line_status", "line_arrivals", "station_disruptions")

# Maps each feed to the exported table containing its landed responses.
RESPONSE_TABLES = {
    "line_status": "status_responses",
    "line_arrivals": "arrival_responses",
    "station_disruptions": "disruption_responses",
    "bus_arrivals": "bus_responses",
}

SCHEMAS = {
    "line_status": schemas.LINE_STATUS,
    "line_arrivals": schemas.LINE_ARRIVALS,
    "station_disruptions": schemas.STATION_DISRUPTIONS,
    "station_names": schemas.STATION_NAMES,
    "status_lookups": schemas.STATUS_LOOKUPS,
    **dict.fromkeys(RESPONSE_TABLES.values(), schemas.RESPONSE),
}

# Either a directory of exported tables or a mapping from table name to DataFrame.
type Tables = str | Mapping[str, DataFrame]


def read_export(spark: SparkSession, data_dir: Tables, table_name: str) -> DataFrame:
    if isinstance(data_dir, Mapping):
        return data_dir[table_name]
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_histories(
    spark: SparkSession, data_dir: str, feeds: Iterable[str] = HISTORIES
) -> dict[str, DataFrame]:
    """Read the raw history of each feed, keyed by feed name."""
    return {feed: read_export(spark, data_dir, feed) for feed in feeds}


def read_lookup_tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read a feed's lookup tables, keyed by table name."""
    return {name: read_export(spark, data_dir, name) for name in table_names}


def read_responses(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return read_export(spark, data_dir, RESPONSE_TABLES[feed])


def stream_rows(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Stream Parquet files recursively from `input_dir`, using the schema of `table_name`."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**RECURSIVE_READ_OPTIONS)
        .parquet(input_dir)
    )
