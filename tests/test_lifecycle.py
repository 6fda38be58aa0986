"""Sequences of jobs run against one warehouse. No job may drop or revert another job's changes."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linepulse.feeds.registry import LINE_STATUS
from linepulse.models.marts import DISRUPTION_TRENDS, LINE_PERFORMANCE, MARTS
from linepulse.plans.audit import analyse
from linepulse.plans.feed_run import run_feed
from linepulse.plans.history import import_history
from linepulse.plans.incremental import merge_new_rows, rebuild_mart
from linepulse.plans.maintenance import apply_retention
from linepulse.plans.policy import update_policy
from linepulse.plans.publish import publish_passing_dates
from linepulse.plans.rebuild import rebuild, reprocess_line_performance
from linepulse.sources.exports import stream_rows
from linepulse.sources.warehouse import NAMESPACES
from linepulse.streaming import live
from tests.support import (
    Stopped,
    arrow_table,
    assert_same_rows,
    at,
    make_df,
    notice,
    reading,
    response,
    collect_rows,
    status_document,
    fail_before_publish,
)


def reading_on_day(day, severity, **overrides):
    return reading(f"2025-03-{day:02d}T08:00", severity, **overrides)


def table_versions(warehouse):
    return {
        (ns, table.name): table.version
        for ns in NAMESPACES
        for table in warehouse.tables(ns)
    }


@pytest.fixture
def readings(spark):
    return lambda *rows: make_df(spark, "line_status", rows)


@pytest.fixture
def poll(spark):
    def make_poll_df(poll_id, day, *severities):
        poll_response = response(
            poll_id, status_document(*severities), f"2025-03-{day:02d}T08:00"
        )
        return make_df(spark, "status_responses", [poll_response])

    return make_poll_df


@pytest.fixture
def stream_in(spark, tmp_path):
    def write_and_drain(warehouse, *rows):
        (source_dir := tmp_path / "rows").mkdir(exist_ok=True)
        pq.write_table(
            arrow_table("line_status", rows), source_dir / f"{rows[0]['id']}.parquet"
        )
        live.line_performance(
            warehouse, stream_rows(spark, str(source_dir), "line_status")
        ).drain()

    return write_and_drain


def test_catalog_views_stay_consistent_across_all_job_types(
    spark, warehouse, readings, poll, stream_in
):
    warehouse = replace(warehouse, catalog_prefix="life_")

    def read_performance():
        """Return the reading count and maximum severity, keyed by day of the month."""
        view_df = spark.table("life_marts.mart_line_performance")
        hourly_df = view_df.selectExpr(
            "day(ingested_date)", "status_readings", "max_severity"
        )
        return {day: tuple(metrics) for day, *metrics in collect_rows(hourly_df)}

    import_history(
        warehouse,
        LINE_STATUS,
        readings(reading_on_day(1, 1), reading_on_day(1, 1), reading_on_day(2, 2)),
    )
    run_feed(warehouse, LINE_STATUS, poll(1, 3, 3))
    assert read_performance() == {1: (2, 1), 2: (1, 2), 3: (1, 3)}

    stream_in(
        warehouse, reading_on_day(4, 4, id=10**6), reading_on_day(3, 5, id=10**6 + 1)
    )
    assert read_performance() == {1: (2, 1), 2: (1, 2), 3: (2, 5), 4: (1, 4)}

    for _ in range(2):
        merge_new_rows(
            warehouse, LINE_PERFORMANCE, readings(reading_on_day(2, 6, id=10**6 + 2))
        )
    merged = {1: (2, 1), 2: (2, 6), 3: (2, 5), 4: (1, 4)}
    assert read_performance() == merged

    run_feed(warehouse, LINE_STATUS, poll(2, 5, 7, 99))
    assert collect_rows(
        publish_passing_dates(warehouse).filter("NOT published"), "ingested_date"
    ) == [date(2025, 3, 5)]
    assert read_performance() == merged

    assert run_feed(warehouse, LINE_STATUS, poll(3, 6, None)).outcome == "ingest_failed"
    assert read_performance() == merged
    run_feed(warehouse, LINE_STATUS, poll(4, 6, 8))
    assert read_performance() == merged | {6: (1, 8)}

    with fail_before_publish("marts/mart_line_performance"), pytest.raises(Stopped):
        reprocess_line_performance(warehouse)
    assert read_performance() == merged | {6: (1, 8)}
    reprocess_line_performance(warehouse)
    corrected = {1: (1, 1), 2: (2, 6), 3: (2, 5), 4: (1, 4), 5: (1, 7), 6: (1, 8)}
    assert read_performance() == corrected

    run_feed(warehouse, LINE_STATUS, poll(5, 6, 8, 9))
    assert read_performance() == corrected | {6: (2, 9)}
    trends_df = spark.table("life_marts.mart_disruption_trends")
    assert [
        count for _, count in collect_rows(trends_df, "trend_date", "total_readings")
    ] == [2, 2, 2, 1, 2, 3]

    apply_retention(warehouse.raw("line_status"), at("2025-03-06T08:00"), days=1)
    assert collect_rows(
        spark.table("life_staging.stg_line_status"), "status_severity"
    ) == [7, 8, 8, 9, 99]
    rebuild(warehouse, selection=LINE_PERFORMANCE.name)
    assert read_performance() == {5: (1, 7), 6: (2, 9)}

    update_policy(warehouse, LINE_PERFORMANCE, correction=None, gated=False)
    rebuild_mart(warehouse, LINE_PERFORMANCE)
    assert read_performance() == {5: (2, 99), 6: (3, 9)}


@pytest.mark.parametrize("mart", MARTS.values(), ids=MARTS)
def test_merge_preserves_rows_from_full_build(spark, warehouse, mart):
    rows = [
        reading_on_day(day, day) | notice(f"2025-03-0{day}T08:00", f"S{day % 3}")
        for day in (1, 2, 3, 4)
    ]
    rebuild_mart(warehouse, mart, make_df(spark, mart.feed, rows[:3]))
    merge_new_rows(warehouse, mart, make_df(spark, mart.feed, rows[2:]))
    assert_same_rows(
        warehouse.mart(mart.name).read(), mart.build(make_df(spark, mart.feed, rows))
    )


def test_gate_and_correction_set_with_explicit_input_persist_across_runs(
    warehouse, readings, poll
):
    import_history(
        warehouse,
        LINE_STATUS,
        readings(reading_on_day(1, 1), reading_on_day(1, 1), reading_on_day(2, 99)),
    )
    publish_passing_dates(warehouse, warehouse.raw("line_status").read())
    run_feed(warehouse, LINE_STATUS, poll(1, 3, 3))
    assert collect_rows(
        warehouse.mart(LINE_PERFORMANCE.name).read(), "max_severity", "status_readings"
    ) == [(1, 2), (3, 1)]
    reprocess_line_performance(warehouse, warehouse.raw("line_status").read())
    run_feed(warehouse, LINE_STATUS, poll(2, 3, 3))
    assert collect_rows(
        warehouse.mart(LINE_PERFORMANCE.name).read(), "max_severity", "status_readings"
    ) == [(1, 1), (3, 1)]


def test_partial_publish_preserves_other_dates(warehouse, readings):
    rebuild_mart(warehouse, LINE_PERFORMANCE, readings(reading_on_day(1, 1)))
    publish_passing_dates(warehouse, readings(reading_on_day(2, 2)))
    assert collect_rows(
        warehouse.mart(LINE_PERFORMANCE.name).read(), "max_severity"
    ) == [1, 2]


def test_job_order_that_would_lose_data_raises_without_modifying_tables(
    warehouse, readings, poll, stream_in
):
    external_df = readings(reading_on_day(1, 1))
    rebuild_mart(warehouse, LINE_PERFORMANCE, external_df)
    reprocess_line_performance(warehouse, external_df)
    warehouse.mart(DISRUPTION_TRENDS.name, "trend_date").overwrite(
        DISRUPTION_TRENDS.build(external_df)
    )
    versions_before = table_versions(warehouse)
    with pytest.raises(ValueError, match="rows that raw history lacks"):
        run_feed(warehouse, LINE_STATUS, poll(1, 2, 2))
    with pytest.raises(ValueError, match="needs the earlier raw rows"):
        merge_new_rows(warehouse, LINE_PERFORMANCE, readings(reading_on_day(2, 2)))
    with pytest.raises(ValueError, match="no totals"):
        merge_new_rows(warehouse, DISRUPTION_TRENDS, readings(reading_on_day(2, 2)))
    with pytest.raises(StreamingQueryException, match="not from batch"):
        stream_in(warehouse, reading_on_day(2, 2))
    assert table_versions(warehouse) == versions_before


def test_analyses_read_stored_history_without_modifying_it(spark, warehouse, readings):
    import_history(
        warehouse, LINE_STATUS, readings(reading_on_day(1, 9), reading_on_day(2, 0))
    )
    versions_before = table_versions(warehouse)
    lookups_df = make_df(
        spark,
        "status_lookups",
        [{"lookup_id": 1, "line_id": "RED", "asked_at": at("2025-03-01T12:00")}],
    )
    assert collect_rows(
        analyse(warehouse, "status_as_of", lookups_df), "status_severity"
    ) == [9]
    assert collect_rows(
        analyse(warehouse, "line_disruption_episodes"), "recovery_seconds"
    ) == [86400]
    assert analyse(warehouse, "platform_headways").isEmpty()
    assert table_versions(warehouse) == versions_before
