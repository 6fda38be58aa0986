"""Tests for versioned tables, which write data files first and then publish them atomically."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import explain_plan, collect_rows

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, "day date, value int")


@pytest.fixture
def table(warehouse, rows):
    mart_table = warehouse.mart("figures", "day")
    mart_table.append(rows((FIRST, 1), (SECOND, 2), (None, 3)), {"batch": 0})
    return mart_table


def test_reopened_table_retains_rows_marks_and_date_column(warehouse, table, rows):
    for batch_id in range(1, 6):
        table.append(rows((SECOND, 10 * batch_id)), {"batch": batch_id})
        assert warehouse.mart("figures").marks == {"batch": batch_id}
    reopened = warehouse.mart("figures")
    assert (reopened.date_column, reopened.dates()) == ("day", {FIRST, SECOND, None})
    assert collect_rows(reopened.read(), "value") == [1, 2, 3, 10, 20, 30, 40, 50]


def test_reading_one_date_prunes_other_partitions(table):
    assert [Path(file).parent.name for file in table.read([FIRST]).inputFiles()] == [
        "day=2025-03-01"
    ]
    assert collect_rows(table.read([None])) == [(None, 3)]
    assert "PartitionFilters: [isnotnull(day" in explain_plan(
        table.read().filter(col("day") == FIRST)
    )


def test_replacing_partition_preserves_other_partitions_and_earlier_snapshots(
    table, rows
):
    snapshot_df, version = table.read(), table.version
    table.replace([SECOND], rows((SECOND, 20)))
    assert collect_rows(table.read(), "value") == [1, 3, 20]
    assert collect_rows(snapshot_df, "value") == [1, 2, 3]
    assert table.dates_changed_since(version) == {SECOND}
    assert [Path(folder).name for folder in table.retired_folders()] == [
        "day=2025-03-02"
    ]


def test_replace_rejects_rows_outside_target_partitions(table, rows):
    with pytest.raises(ValueError, match="outside the dates"):
        table.replace([SECOND], rows((FIRST, 10)))
    assert collect_rows(table.read(), "value") == [1, 2, 3]


def test_failed_write_leaves_table_unchanged(warehouse, table):
    failing_df = table.read().withColumn(
        "value", when(col("value") < 3, 0).otherwise(raise_error("no good"))
    )
    with pytest.raises(Exception, match="no good"):
        table.overwrite(failing_df)
    assert collect_rows(warehouse.mart("figures").read(), "value") == [1, 2, 3]


def test_stale_writer_fails_instead_of_overwriting_concurrent_commit(
    warehouse, table, rows
):
    warehouse.mart("figures").append(rows((FIRST, 4)))
    with pytest.raises(FileExistsError):
        table.append(rows((FIRST, 5)))
    assert collect_rows(warehouse.mart("figures").read(), "value") == [1, 2, 3, 4]


def test_table_sql_selects_only_current_rows(spark, table, rows):
    for dates in ([FIRST], [SECOND], [None]):
        table.replace(dates, rows())
        result_df = spark.sql(table.sql())
        assert (result_df.dtypes, collect_rows(result_df)) == (
            table.read().dtypes,
            collect_rows(table.read()),
        )
