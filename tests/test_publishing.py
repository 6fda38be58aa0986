"""Tests for mart rebuilds, data quality gates and dashboard serving."""

from datetime import date

import pytest
from pyspark.sql.functions import col, expr, raise_error

from linepulse.models.layers import define_models
from linepulse.models.marts import LINE_PERFORMANCE
from linepulse.plans.dashboard import refresh_dashboard
from linepulse.plans.publish import FAILING_READINGS, publish_passing_dates
from linepulse.plans.rebuild import CHECKS_REPORT, rebuild, select_models
from linepulse.quality.checks import (
    ChecksFailed,
    check_report,
    failing_values,
    require_passing,
)
from linepulse.quality.declared import DECLARED_CHECKS
from linepulse.sources.exports import read_histories
from tests.support import (
    assert_same_rows,
    make_df,
    reading,
    collect_rows,
    run_reference_sql,
)


@pytest.fixture
def histories(spark, empty):
    """Return a factory for the three raw histories, all empty except for the given line status rows."""
    return lambda *readings: read_histories(spark, empty) | {
        "line_status": make_df(spark, "line_status", readings)
    }


def test_select_models_returns_all_models_a_layer_or_a_model_with_dependencies():
    assert len(select_models(None)) == 9
    assert select_models("staging") == [
        "stg_line_status",
        "stg_line_arrivals",
        "stg_station_disruptions",
    ]
    assert select_models("mart_disruption_trends") == [
        "raw_line_status",
        "stg_line_status",
        "mart_disruption_trends",
    ]
    with pytest.raises(ValueError, match="neither a layer nor a model"):
        select_models("mart")


def test_rebuild_replaces_mart_atomically(spark, warehouse, histories):
    rebuild(warehouse, histories(reading("2025-03-01T08:00", 1)), LINE_PERFORMANCE.name)
    raw_dfs = histories(reading("2025-03-02T08:00", 2, " RED"))
    rebuild(warehouse, raw_dfs, LINE_PERFORMANCE.name)
    assert [table.name for table in warehouse.tables("marts")] == [
        LINE_PERFORMANCE.name
    ]
    assert collect_rows(spark.table("stg_line_status"), "line_id") == ["red"]

    failing_df = raw_dfs["line_status"].withColumn(
        "line_name", raise_error("no good").cast("string")
    )
    with pytest.raises(Exception, match="no good"):
        rebuild(warehouse, raw_dfs | {"line_status": failing_df}, LINE_PERFORMANCE.name)
    assert collect_rows(
        warehouse.mart(LINE_PERFORMANCE.name).read(), "ingested_date"
    ) == [date(2025, 3, 2)]


def test_stored_report_and_panels_match_reference_sql(spark, warehouse, awkward):
    raw_dfs = read_histories(spark, awkward)
    rebuild(warehouse, raw_dfs)
    assert_same_rows(
        warehouse.report(CHECKS_REPORT).read(),
        run_reference_sql("declared_checks_report", awkward),
    )

    for _ in range(2):
        refresh_dashboard(warehouse, raw_dfs["line_status"])
    panels = [panel for panel in warehouse.tables("panels") if panel.name != "headline"]
    assert len(panels) == 5
    for panel in panels:
        assert_same_rows(panel.read(), run_reference_sql(panel.name, awkward))


def test_date_failing_quality_gate_keeps_previously_published_rows(spark, warehouse):
    readings = [reading("2025-03-01T08:00", 1), reading("2025-03-02T08:00", 2)]
    publish_passing_dates(warehouse, make_df(spark, "line_status", readings))
    new_readings = [
        reading("2025-03-01T08:15", 99),
        reading("2025-03-02T08:15", 5),
        reading(None, 3),
    ]
    result_df = publish_passing_dates(
        warehouse, make_df(spark, "line_status", readings + new_readings)
    )

    assert collect_rows(result_df, "ingested_date", "published", "mart_rows") == [
        (None, False, 0),
        (date(2025, 3, 1), False, 1),
        (date(2025, 3, 2), True, 1),
    ]
    assert collect_rows(
        warehouse.mart(LINE_PERFORMANCE.name).read(), "max_severity"
    ) == [1, 5]
    assert collect_rows(warehouse.report(FAILING_READINGS).read(), "id") == [
        new_readings[0]["id"],
        new_readings[2]["id"],
    ]


def test_valid_models_pass_every_check(histories):
    require_passing(
        check_report(define_models(histories(reading("08:00", 1))), DECLARED_CHECKS)
    )


def test_every_declared_check_can_fail(spark):
    numeric_cols = [
        "status_severity",
        "time_to_station",
        "time_to_station_seconds",
        "health_score",
    ]
    string_cols = [
        "line_id",
        "station_id",
        "ingested_at",
        "trend_date",
        "service_status",
        "reliability_grade",
    ]
    invalid_df = spark.createDataFrame([(-1,), (-1,), (None,)], "id long")
    invalid_df = invalid_df.withColumns(
        dict.fromkeys(numeric_cols, col("id"))
        | dict.fromkeys(string_cols, expr("string(id)"))
    )
    report_df = check_report(
        dict.fromkeys(DECLARED_CHECKS, invalid_df), DECLARED_CHECKS
    )
    assert collect_rows(report_df, "passed") == [False] * 34
    with pytest.raises(ChecksFailed, match=r"unique\(raw_line_status.id\)"):
        require_passing(report_df)


def test_detects_duplicates_among_ids_in_same_bitmap_word(spark):
    ids = [*range(-70, 70), 2**63 - 1, -(2**63), None, None]
    for duplicates in ([], [-1], [63, 2**63 - 1]):
        model_df = spark.createDataFrame(zip(ids + duplicates), "id long")
        failures_df = failing_values({"raw_line_status": model_df}, DECLARED_CHECKS)
        assert collect_rows(failures_df, "bad_value", "n_records") == [
            (str(duplicate), 2) for duplicate in duplicates
        ]
