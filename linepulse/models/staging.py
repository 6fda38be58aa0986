"""Staging models: drop invalid raw rows, normalise ids and fill nulls with defaults.

Staging is never materialised. Each model is a filter and a projection, defined as SQL expressions so that
one definition serves DataFrame code, streams and catalog views.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from linepulse.functions.clock import HOUR, bucket_start_sql, utc_date_sql
from linepulse.functions.text import clean_id_sql, title_case_sql

# Default values for nulls. Empty strings are not replaced.
UNKNOWN = "Unknown"
UNKNOWN_STATION = "Unknown Station"
NO_CATEGORY = "None"
GENERAL_CATEGORY = "General"

_INGESTED_HOUR_SQL = bucket_start_sql("ingested_at", HOUR)
_INGESTED_DATE_SQL = utc_date_sql("ingested_at")


@dataclass(frozen=True)
class StagingModel:
    keep: str
    columns: Mapping[str, str]

    def __call__(self, raw: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Apply the filter and projection to `raw`, including `passthrough_columns` unchanged."""
        columns = {**self.columns, **{name: name for name in passthrough_columns}}
        return raw.filter(self.keep).selectExpr(*_alias_expressions(columns))

    def sql(self, raw_table: str) -> str:
        """Return the model as a SELECT statement over `raw_table`."""
        return f"SELECT {', '.join(_alias_expressions(self.columns))} FROM {raw_table} WHERE {self.keep}"


def _alias_expressions(columns: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def _coalesce_sql(column: str, default: str) -> str:
    return f"coalesce({column}, '{default}')"


line_status = StagingModel(
    keep="line_id IS NOT NULL AND status_severity IS NOT NULL",
    columns={
        "id": "id",
        "line_id": clean_id_sql("line_id"),
        "line_name": title_case_sql("line_name"),
        "status_severity": "status_severity",
        "status_description": _coalesce_sql("status_severity_description", UNKNOWN),
        "disruption_reason": _coalesce_sql("reason", ""),
        "disruption_category": _coalesce_sql("disruption_category", NO_CATEGORY),
        "_loaded_at": "ingested_at",
        "ingested_hour": _INGESTED_HOUR_SQL,
        "ingested_date": _INGESTED_DATE_SQL,
    },
)

line_arrivals = StagingModel(
    keep="line_id IS NOT NULL AND station_id IS NOT NULL AND time_to_station > 0",
    columns={
        "id": "id",
        "line_id": clean_id_sql("line_id"),
        "station_id": clean_id_sql("station_id"),
        "station_name": _coalesce_sql("station_name", UNKNOWN_STATION),
        "destination_name": _coalesce_sql("destination_name", UNKNOWN),
        "time_to_station_seconds": "time_to_station",
        # A tenth of a minute is 6 seconds; adding 3 before the integer division gives exact half-up rounding.
        "time_to_station_minutes": "((time_to_station + 3L) div 6) / 10",
        "expected_arrival": "expected_arrival",
        "_loaded_at": "ingested_at",
        "ingested_hour": _INGESTED_HOUR_SQL,
    },
)

station_disruptions = StagingModel(
    keep="station_id IS NOT NULL",
    columns={
        "id": "id",
        "station_id": clean_id_sql("station_id"),
        "station_name": _coalesce_sql("station_name", UNKNOWN_STATION),
        "disruption_type": _coalesce_sql("disruption_type", UNKNOWN),
        "category": _coalesce_sql("category", GENERAL_CATEGORY),
        "description": _coalesce_sql("description", ""),
        "_loaded_at": "ingested_at",
        "disruption_date": _INGESTED_DATE_SQL,
        "disruption_hour": _INGESTED_HOUR_SQL,
    },
)

MODELS = {
    "line_status": line_status,
    "line_arrivals": line_arrivals,
    "station_disruptions": station_disruptions,
}


def dated_readings(raw_status: DataFrame) -> DataFrame:
    """Stage status rows with a non-null `ingested_at`, keeping that column."""
    return line_status(_filter_timestamped(raw_status), "ingested_at")


def stage_timestamped_arrivals(raw_arrivals: DataFrame) -> DataFrame:
    """Stage arrivals with a non-null `ingested_at`, keeping that column and the vehicle, platform and destination."""
    return line_arrivals(
        _filter_timestamped(raw_arrivals),
        "ingested_at",
        "vehicle_id",
        "platform_name",
        "destination_id",
    )


def stage_timestamped_disruptions(raw_disruptions: DataFrame) -> DataFrame:
    """Stage station disruptions with a non-null `ingested_at`, keeping that column."""
    return station_disruptions(_filter_timestamped(raw_disruptions), "ingested_at")


def _filter_timestamped(raw: DataFrame) -> DataFrame:
    return raw.filter("ingested_at IS NOT NULL")
