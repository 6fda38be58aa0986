"""UTC time buckets and durations.

All functions use epoch arithmetic, so results do not depend on the session time zone.
Durations are integer microseconds. The `_sql` variants are for use in view definitions.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, unix_micros

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def bucket_start_sql(column: str, bucket_micros: int) -> str:
    return f"timestamp_micros(unix_micros({column}) - pmod(unix_micros({column}), {bucket_micros}))"


def bucket_index_sql(column: str, bucket_micros: int) -> str:
    return (
        f"(unix_micros({bucket_start_sql(column, bucket_micros)}) div {bucket_micros})"
    )


def utc_date_sql(column: str) -> str:
    return f"date_from_unix_date(int({bucket_index_sql(column, DAY)}))"


def slot_start(column: str, bucket_micros: int) -> Column:
    """Round the timestamp down to the start of its time bucket of length `bucket_micros`."""
    return expr(bucket_start_sql(column, bucket_micros))


def bucket_index(column: str, bucket_micros: int) -> Column:
    """Return the index of the timestamp's time bucket. Adjacent buckets have consecutive indices."""
    return expr(bucket_index_sql(column, bucket_micros))


def utc_date(column: str) -> Column:
    return expr(utc_date_sql(column))


def utc_hour_of_day(column: str) -> Column:
    return expr(f"int(pmod({bucket_index_sql(column, HOUR)}, 24))")


def is_in_dates(date_col: Column, dates: Collection[date | None]) -> Column:
    """Check whether `date_col` is in `dates`, where None matches a null date."""
    is_match = date_col.isin([day for day in dates if day])
    return is_match | date_col.isNull() if None in dates else is_match


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / SECOND


def from_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds to an aware UTC datetime. Collected timestamps would use the local time zone."""
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)
