"""Incremental merges match a full build regardless of batching, redelivery or interruption."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from linepulse.models import staging
from linepulse.models.marts import DISRUPTION_TRENDS, LINE_PERFORMANCE, MARTS
from linepulse.plans import line_states
from linepulse.plans.incremental import merge_new_rows, totals_table, with_change_type
from linepulse.sources.exports import read_export
from linepulse.sources.replay import split_into_batches
from linepulse.sources.table import Table
from linepulse.streaming.batches import bookmark_if_new_batch
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    make_df,
    reading,
    collect_rows,
    run_reference_sql,
    fail_before_publish,
)


@pytest.mark.parametrize("mart", MARTS.values(), ids=MARTS)
def test_interrupted_or_repeated_merge_is_idempotent(spark, warehouse, awkward, mart):
    raw_df = read_export(spark, awkward, mart.feed)
    old_df, new_df = split_into_batches(raw_df, 2)
    merge_new_rows(warehouse, mart, old_df)
    with fail_before_publish(f"marts/{mart.name}"), pytest.raises(Stopped):
        merge_new_rows(warehouse, mart, new_df)
    for replayed_df in (new_df, raw_df):
        merge_new_rows(warehouse, mart, replayed_df)
    assert_same_rows(
        warehouse.mart(mart.name).read(), run_reference_sql(mart.name, awkward)
    )


@pytest.mark.parametrize(
    ("mart", "rewritten", "changes"),
    [
        (LINE_PERFORMANCE, [2], ["unchanged", "updated", "unchanged", "unchanged"]),
        (
            DISRUPTION_TRENDS,
            [2, 5, 6],
            ["unchanged", "updated", "updated", "unchanged"],
        ),
    ],
    ids=["performance", "trends"],
)
def test_late_reading_rewrites_only_required_partitions(
    spark, warehouse, mart, rewritten, changes
):
    on_time = [reading(f"2025-03-0{day}T08:00", 2) for day in (1, 2, 5, 6)]
    merge_new_rows(warehouse, mart, make_df(spark, "line_status", on_time))
    before = warehouse.mart(mart.name)
    merge_new_rows(
        warehouse,
        mart,
        make_df(spark, "line_status", [reading("2025-03-02T08:30", 10)]),
    )
    after = warehouse.mart(mart.name)
    assert after.dates_changed_since(before.version) == {
        date(2025, 3, day) for day in rewritten
    }
    actual = collect_rows(
        with_change_type(before, after, mart.key), mart.date_column, "change_type"
    )
    assert [change for _, change in actual] == changes


def test_trends_extend_lookback_only_for_lines_missing_from_previous_date(
    spark, warehouse
):
    def merge_and_get_days_read(*readings):
        with patch.object(
            Table, "read", autospec=True, side_effect=Table.read
        ) as read_spy:
            merge_new_rows(
                warehouse, DISRUPTION_TRENDS, make_df(spark, "line_status", readings)
            )
        return {
            day.day for (_, dates), _ in read_spy.call_args_list for day in dates if day
        }

    red_readings = [reading(f"2025-03-0{day}T08:00", day) for day in (1, 2, 3)]
    merge_and_get_days_read(
        *red_readings,
        reading("2025-03-01T08:00", 8, "blue"),
        reading("2025-03-02T08:00", 9, "blue"),
    )
    assert merge_and_get_days_read(reading("2025-03-05T08:00", 5)) == {3, 5}
    assert merge_and_get_days_read(
        *(reading("2025-03-06T08:00", 6, line) for line in ("red", "blue", "new"))
    ) == {1, 2, 3, 5, 6}
    trends_df = (
        warehouse.mart(DISRUPTION_TRENDS.name).read().filter("day(trend_date) >= 5")
    )
    assert collect_rows(trends_df, "line_id", "prev_day_severity") == [
        ("blue", 9),
        ("new", None),
        ("red", 3),
        ("red", 5),
    ]


def test_totals_merged_by_id_reject_streaming_batches(spark, warehouse):
    merge_new_rows(
        warehouse,
        LINE_PERFORMANCE,
        make_df(spark, "line_status", [reading("08:00", 2)]),
    )
    with pytest.raises(ValueError, match="not from batch"):
        bookmark_if_new_batch(totals_table(warehouse, LINE_PERFORMANCE), 0)


def test_line_states_are_independent_of_delivery_order(spark, warehouse, awkward):
    readings_df = staging.dated_readings(read_export(spark, awkward, "line_status"))
    ingested_at = col("ingested_at")
    is_early = ingested_at < at("2025-03-29T01:00")
    is_late = ingested_at >= at("2025-03-30T00:30")

    line_states.merge_alerts(warehouse, readings_df.filter(is_early))
    with fail_before_publish("marts/line_status_periods"), pytest.raises(Stopped):
        line_states.merge_alerts(warehouse, readings_df.filter(is_late))
    for batch_filter in (is_late, ~is_early & ~is_late, is_late):
        line_states.merge_alerts(warehouse, readings_df.filter(batch_filter))
    for batch_filter in (is_late, ~is_late, is_early):
        line_states.upsert_current_status(warehouse, readings_df.filter(batch_filter))

    assert_same_rows(
        line_states.read_periods(warehouse),
        run_reference_sql("line_status_periods", awkward),
    )
    assert_same_rows(
        line_states.read_alerts(warehouse),
        run_reference_sql("stream_status_alerts", awkward),
    )
    assert_same_rows(
        line_states.read_current_status(warehouse),
        run_reference_sql("current_status_upsert", awkward),
    )


def test_late_reading_retracts_recovery_alert_and_merges_periods(spark, warehouse):
    def merge_and_get_alerts(*readings):
        line_states.merge_alerts(
            warehouse, staging.dated_readings(make_df(spark, "line_status", readings))
        )
        return [
            alert
            for _, alert in collect_rows(
                line_states.read_alerts(warehouse), "changed_at", "alert"
            )
        ]

    daily_readings = [
        reading("2025-03-09T08:00", 9),
        reading("2025-03-10T00:00", 1),
        reading("2025-03-11T08:00", 9),
    ]
    assert merge_and_get_alerts(*daily_readings) == [
        "disrupted",
        "recovered",
        "disrupted",
    ]
    assert merge_and_get_alerts(reading("2025-03-10T00:00", 9)) == ["disrupted"]
    assert merge_and_get_alerts() == ["disrupted"]
    assert collect_rows(line_states.read_periods(warehouse)) == [
        ("red", at("2025-03-09T08:00"), None, 9, 3, True)
    ]
