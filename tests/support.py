"""Helpers for building small test tables and comparing results."""

import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from linepulse.crosscheck import load_sql
from linepulse.sources.exports import SCHEMAS
from linepulse.sources.files import Folder
from linepulse.sources.table import Table

_ids = count(1)

# Synthetic bodies: valid JSON followed by text that looks like the rest of an enclosing object.
BODIES_WITH_TRAILING_TEXT = (
    '[],"x":1',
    '{"id": "red"},"status":500',
    '[{"id": "red"}],"complete":true} <html>',
    'null,"one":{}',
    '{}],"x":[{}',
    '[],"x":[]}} <html>',
    '[]},"sealed":{"x":[]',
)


def at(text):
    """Parse an ISO string as a UTC timestamp. The date defaults to 10 March 2025."""
    if text is None or isinstance(text, datetime):
        return text
    return datetime.fromisoformat(
        text if "-" in text else f"2025-03-10T{text}"
    ).replace(tzinfo=UTC)


def reading(stamp, severity, line_id="red", **others):
    row = {
        "id": next(_ids),
        "line_id": line_id,
        "line_name": "red",
        "status_severity": severity,
    }
    return {**row, "ingested_at": at(stamp), **others}


def prediction(stamp, wait_seconds, line_id="red", station_id="A", **others):
    row = {
        "id": next(_ids),
        "line_id": line_id,
        "station_id": station_id,
        "station_name": "Alder",
    }
    return {**row, "time_to_station": wait_seconds, "ingested_at": at(stamp), **others}


def notice(stamp, station_id="A", station_name="Alder", **others):
    row = {"id": next(_ids), "station_id": station_id, "station_name": station_name}
    return {**row, "ingested_at": at(stamp), **others}


def response(poll_id, body, stamp="08:00", http_status=200):
    """Build a landed API response row, serialising `body` as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    poll = {"poll_id": poll_id, "polled_at": at(stamp)}
    return {"response_id": next(_ids), **poll, "http_status": http_status, "body": text}


def status_document(*severities, line_id="red"):
    return {
        "id": line_id,
        "name": line_id,
        "lineStatuses": [{"statusSeverity": severity} for severity in severities],
    }


def arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def make_df(spark, name, rows):
    """Create a DataFrame from `rows` with the schema of the exported table `name`. Omitted columns are null."""
    return spark.createDataFrame(arrow_table(name, rows))


def write_exports(output_dir: Path, **tables):
    """Write every exported table to `output_dir` as Parquet. Tables not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class Stopped(Exception):
    """Raised to simulate a job crash."""


def fail_before_publish(table):
    """Return a patch that fails a job after it writes the files of `table` (e.g. "raw/x") but before it publishes."""
    original_publish = Folder.publish

    def publish_or_fail(folder, *names):
        if folder.path.endswith(table):
            raise Stopped
        original_publish(folder, *names)

    return patch.object(Folder, "publish", publish_or_fail)


@contextmanager
def folders_read(table):
    """Yield a list that records each data folder of `table` (e.g. "raw/x") every time it is opened for reading."""
    original_read, folders = Table.read, []

    def read_and_record(self, dates=None):
        if self.data_path.endswith(f"{table}/data"):
            folders.extend(self.folders(dates))
        return original_read(self, dates)

    with patch.object(Table, "read", read_and_record):
        yield folders


def explain_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_reference_sql(name, data_dir):
    """Run the reference SQL query `name` in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(load_sql(name)).to_arrow_table()


def collect_rows(result, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, or as plain values if one column is requested."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names)),
        key=_order,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected):
    """Assert that both results have the same rows in any order, including duplicates, within float tolerance."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted


def _order(row):
    """Return a nulls-first sort key, rounding floats so that floating-point error does not affect the order."""
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]
