"""Tests for raw history import, compaction, retention and backfill."""

from datetime import date, timedelta

import pytest

from linepulse.feeds.registry import LINE_STATUS, STATION_DISRUPTIONS
from linepulse.models.marts import STATION_RELIABILITY
from linepulse.plans.history import import_history
from linepulse.plans.incremental import refresh_mart
from linepulse.plans.maintenance import apply_retention, backfill_station_names, compact
from tests.support import (
    Stopped,
    at,
    make_df,
    notice,
    reading,
    collect_rows,
    fail_before_publish,
)


@pytest.fixture
def store_notices(spark, warehouse):
    def store(*notices):
        import_history(
            warehouse,
            STATION_DISRUPTIONS,
            make_df(spark, "station_disruptions", notices),
        )
        return warehouse.raw("station_disruptions")

    return store


def test_overlapping_and_restarted_imports_do_not_create_duplicates(spark, warehouse):
    rows = [
        reading("08:00", 1),
        reading(None, 2),
        reading("08:00", None),
        reading(None, 3, None),
        reading("09:00", 4),
    ]
    with fail_before_publish("set_aside/line_status"), pytest.raises(Stopped):
        import_history(warehouse, LINE_STATUS, make_df(spark, "line_status", rows[1:]))
    for batch in (rows[1:], rows, rows):
        import_history(warehouse, LINE_STATUS, make_df(spark, "line_status", batch))
    assert collect_rows(warehouse.raw("line_status").read(), "status_severity") == [
        1,
        2,
        4,
    ]
    quarantined = collect_rows(
        warehouse.set_aside("line_status").read(), "id", "column_at_fault"
    )
    assert quarantined == [
        (rows[2]["id"], "status_severity"),
        (rows[3]["id"], "line_id"),
    ]


def test_unsorted_export_is_written_as_one_file_per_partition(spark, warehouse):
    days = [at("08:00") + timedelta(days=offset) for offset in range(30)]
    shuffled_df = make_df(
        spark, "station_disruptions", map(notice, days * 100)
    ).repartition(30)
    import_history(warehouse, STATION_DISRUPTIONS, shuffled_df)
    assert warehouse.raw("station_disruptions").files().count() == len(days)


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_failure(
    warehouse, store_notices
):
    store_notices(notice("2025-03-09T08:00"))
    for _ in range(3):
        raw = store_notices(notice("2025-03-10T08:00"), notice(None))
    rows = collect_rows(raw.read())
    version = raw.version

    with fail_before_publish("raw/station_disruptions"), pytest.raises(Stopped):
        compact(raw)
    raw = warehouse.raw("station_disruptions")
    assert collect_rows(compact(raw)) == [
        (None, 3, 1),
        (date(2025, 3, 9), 1, 1),
        (date(2025, 3, 10), 3, 1),
    ]
    assert collect_rows(raw.read()) == rows
    assert raw.dates_changed_since(version) == {None, date(2025, 3, 10)}

    version = raw.version
    compact(raw)
    assert raw.version == version


def test_retention_uses_exact_cutoff_and_keeps_null_timestamps(
    warehouse, store_notices
):
    retained = [None, at("2025-03-08T12:00"), at("2025-03-10T00:00")]
    raw = store_notices(
        *map(notice, ["2025-03-01T00:00", "2025-03-08T11:59:59.999999", *retained])
    )
    with fail_before_publish("raw/station_disruptions"), pytest.raises(Stopped):
        apply_retention(raw, at("12:00"), days=2)

    for expected_deleted in (2, 0):
        report_df = apply_retention(
            warehouse.raw("station_disruptions"), at("12:00"), days=2
        )
        assert sum(collect_rows(report_df, "rows_deleted")) == expected_deleted
        assert (
            collect_rows(warehouse.raw("station_disruptions").read(), "ingested_at")
            == retained
        )


def test_mart_refresh_removes_expired_rows(warehouse, store_notices):
    raw = store_notices(
        notice("2025-03-01T08:00", "A"),
        notice("2025-03-01T08:00", "B"),
        notice("08:00", "B"),
    )
    refresh_mart(warehouse, STATION_RELIABILITY)
    apply_retention(raw, at("12:00"), days=2)
    refresh_mart(warehouse, STATION_RELIABILITY)
    assert collect_rows(
        warehouse.mart(STATION_RELIABILITY.name).read(),
        "station_id",
        "total_disruptions",
    ) == [("b", 1)]


def test_station_name_backfill_rewrites_affected_partitions_once(
    spark, warehouse, store_notices
):
    # Simulate an advisory message stored as a station name.
    bad_name = "The lift is out."
    raw = store_notices(
        notice("2025-03-09T08:00"),
        notice("08:00", "a", bad_name),
        notice("08:00", "A ", bad_name),
    )
    names_df = make_df(
        spark, "station_names", [{"station_id": "A", "station_name": "Alder"}]
    )

    with fail_before_publish("marts/mart_station_reliability"), pytest.raises(Stopped):
        backfill_station_names(warehouse, names_df)
    mart_df = backfill_station_names(warehouse, names_df)
    assert collect_rows(mart_df, "station_name", "total_disruptions") == [
        ("Alder", 2),
        (bad_name, 1),
    ]

    repaired = warehouse.raw("station_disruptions")
    assert (repaired.version, repaired.dates_changed_since(raw.version)) == (
        raw.version + 1,
        {date(2025, 3, 10)},
    )
    assert collect_rows(repaired.read().drop("station_name")) == collect_rows(
        raw.read().drop("station_name")
    )
