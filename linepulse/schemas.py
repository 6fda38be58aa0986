"""Explicit schemas for all inputs. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
INSTANT = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


LINE_STATUS = _struct(
    id=BIGINT,
    line_id=TEXT,
    line_name=TEXT,
    status_severity=INT,
    status_severity_description=TEXT,
    reason=TEXT,
    disruption_category=TEXT,
    disruption_description=TEXT,
    ingested_at=INSTANT,
)

LINE_ARRIVALS = _struct(
    id=BIGINT,
    vehicle_id=TEXT,
    line_id=TEXT,
    line_name=TEXT,
    station_id=TEXT,
    station_name=TEXT,
    platform_name=TEXT,
    destination_id=TEXT,
    destination_name=TEXT,
    time_to_station=INT,
    expected_arrival=INSTANT,
    ingested_at=INSTANT,
)

STATION_DISRUPTIONS = _struct(
    id=BIGINT,
    station_id=TEXT,
    station_name=TEXT,
    disruption_type=TEXT,
    category=TEXT,
    description=TEXT,
    additional_info=TEXT,
    ingested_at=INSTANT,
)

# Ingestion metadata stored with each raw row, in addition to the feed's columns. Imported rows have no poll.
PROVENANCE = _struct(poll_id=BIGINT, poll_valid=BooleanType(), ingested_date=DateType())

STATION_NAMES = _struct(station_id=TEXT, station_name=TEXT)

STATUS_LOOKUPS = _struct(lookup_id=BIGINT, line_id=TEXT, asked_at=INSTANT)

# Landing record written by a collector for each request: the raw HTTP response and the poll it belongs to.
RESPONSE = _struct(
    response_id=BIGINT, poll_id=BIGINT, polled_at=INSTANT, http_status=INT, body=TEXT
)
