"""Jobs that write several marts avoid redundant scans of raw history."""

from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest

from linepulse.feeds.registry import LINE_STATUS, STATION_DISRUPTIONS
from linepulse.functions.scores import Scoring
from linepulse.models.marts import DISRUPTION_TRENDS, LINE_PERFORMANCE
from linepulse.plans import incremental, maintenance
from linepulse.plans.history import import_history, open_history
from linepulse.plans.policy import MartPolicy, update_policy
from tests.support import at, folders_read, make_df, notice, reading, collect_rows


@pytest.fixture
def raw(spark, warehouse):
    """Return a raw history table with a duplicate row, an unknown severity and nulls."""
    duplicate = reading("08:00", 9, disruption_category="Signals")
    edge_cases = [
        reading("09:00", 99),
        reading("2025-03-01T08:00", 1),
        reading(None, 2),
        reading("10:00", None, None),
    ]
    import_history(
        warehouse,
        LINE_STATUS,
        make_df(spark, "line_status", [duplicate, duplicate, *edge_cases]),
        required=(),
    )
    return warehouse.raw("line_status")


def assert_marts_match_history(warehouse):
    for mart in LINE_STATUS.marts:
        stored_df = warehouse.mart(mart.name).read()
        expected_df = mart.build(
            MartPolicy.of(warehouse, mart).corrected(warehouse.raw(mart.feed).read())
        )
        assert (stored_df.dtypes, collect_rows(stored_df)) == (
            expected_df.dtypes,
            collect_rows(expected_df),
        )


def test_line_marts_are_built_from_one_scan_and_merged_from_one_import(
    spark, warehouse, raw
):
    with folders_read("raw/line_status") as scanned_folders:
        incremental.store_marts(warehouse, LINE_STATUS.marts)
    assert scanned_folders == raw.folders()
    assert_marts_match_history(warehouse)

    late_df = make_df(spark, "line_status", [reading("2025-03-01T09:00", 7)] * 2)
    with patch.object(
        incremental, "import_history", wraps=import_history
    ) as import_spy:
        incremental.merge_into_marts(warehouse, LINE_STATUS.marts, late_df)
    assert import_spy.call_count == 1
    assert_marts_match_history(warehouse)


def test_marts_do_not_share_totals_when_correction_or_scoring_differs(warehouse, raw):
    update_policy(warehouse, LINE_PERFORMANCE, correction="without_faulty_readings")
    incremental.store_marts(warehouse, LINE_STATUS.marts)
    assert_marts_match_history(warehouse)
    assert not replace(LINE_PERFORMANCE, scoring=Scoring(disrupted_above=10)).refines(
        DISRUPTION_TRENDS
    )


def test_latest_ingested_at_scans_only_latest_partition(spark, warehouse, raw):
    empty_table = open_history(warehouse, STATION_DISRUPTIONS)
    import_history(
        warehouse,
        STATION_DISRUPTIONS,
        make_df(spark, "station_disruptions", [notice(None)]),
        required=(),
    )
    null_date_table = warehouse.raw("station_disruptions")
    assert maintenance.latest_ingested_at([empty_table, null_date_table]) is None
    with folders_read("raw/line_status") as scanned_folders:
        assert maintenance.latest_ingested_at([raw, null_date_table]) == at("10:00")
    assert scanned_folders == raw.folders([date(2025, 3, 10)])
