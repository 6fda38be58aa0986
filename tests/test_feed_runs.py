"""End-to-end tests for feed runs: restarts, redelivery, late-arriving polls and failures."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from linepulse.feeds.registry import (
    BUS_ARRIVALS,
    LINE_ARRIVALS,
    LINE_STATUS,
    STATION_DISRUPTIONS,
)
from linepulse.models.marts import (
    DISRUPTION_TRENDS,
    LINE_PERFORMANCE,
    STATION_RELIABILITY,
)
from linepulse.plans.feed_run import overdue_feeds, read_mart, run_feed, run_feeds
from linepulse.plans.history import import_history, load_polls
from linepulse.plans.maintenance import apply_retention
from linepulse.sources.landing import LandingFolder, land
from tests.support import (
    Stopped,
    at,
    make_df,
    notice,
    reading,
    response,
    collect_rows,
    status_document,
    fail_before_publish,
)


@pytest.fixture
def landed(spark):
    return lambda *responses: make_df(spark, "status_responses", responses)


@pytest.fixture
def disruptions(spark):
    return STATION_DISRUPTIONS.using(
        {"station_names": make_df(spark, "station_names", [])}
    )


def max_severities(warehouse):
    return collect_rows(read_mart(warehouse, LINE_PERFORMANCE), "max_severity")


def table_versions(warehouse, *namespaces):
    return {
        (ns, table.name): table.version
        for ns in namespaces
        for table in warehouse.tables(ns)
    }


@pytest.mark.parametrize(
    "table", ["raw/line_status", "ledger/line_status", "marts/mart_disruption_trends"]
)
def test_interrupted_run_recovers_on_retry_and_rerun_is_idempotent(
    warehouse, landed, table
):
    responses_df = landed(
        response(1, status_document(3), "08:00"),
        response(2, status_document(9), "09:00"),
    )
    with fail_before_publish(table), pytest.raises(Stopped):
        run_feed(warehouse, LINE_STATUS, responses_df)
    run_feed(warehouse, LINE_STATUS, responses_df)
    assert collect_rows(warehouse.raw("line_status").read(), "status_severity") == [
        3,
        9,
    ]
    assert collect_rows(
        warehouse.ledger("line_status").read(), "poll_id", "rows_inserted"
    ) == [(1, 1), (2, 1)]
    assert collect_rows(read_mart(warehouse, DISRUPTION_TRENDS), "total_readings") == [
        2
    ]

    versions_before = table_versions(
        warehouse, "raw", "ledger", "state", "marts", "reports"
    )
    run_feed(warehouse, LINE_STATUS, responses_df)
    assert (
        table_versions(warehouse, "raw", "ledger", "state", "marts", "reports")
        == versions_before
    )


def test_invalid_poll_is_stored_but_excluded_from_marts_until_a_valid_poll_follows(
    warehouse, landed
):
    run_feed(
        warehouse,
        LINE_STATUS,
        landed(response(1, status_document(3), "2025-03-10T08:00")),
    )
    versions_before = table_versions(warehouse, "marts")

    run = run_feed(
        warehouse,
        LINE_STATUS,
        landed(response(2, status_document(99), "2025-03-11T08:00")),
    )
    assert collect_rows(
        warehouse.raw("line_status").read(), "status_severity", "poll_valid"
    ) == [(3, True), (99, False)]
    assert table_versions(warehouse, "marts") == versions_before
    failed_checks = [failure.split("(")[0] for failure in run.failed_checks]
    assert failed_checks == ["accepted_values", "assert_status_severity_range"]

    run_feed(
        warehouse,
        LINE_STATUS,
        landed(response(3, status_document(4), "2025-03-12T08:00")),
    )
    assert max_severities(warehouse) == [3, 4, 99]

    run_feed(
        warehouse,
        LINE_STATUS,
        landed(response(4, status_document(21), "2025-03-09T08:00")),
    )
    assert max_severities(warehouse) == [3, 4, 21, 99]
    assert collect_rows(
        read_mart(warehouse, DISRUPTION_TRENDS), "prev_day_severity"
    ) == [None, 3.0, 21.0, 99.0]


def test_check_failures_persist_until_rows_expire_and_id_uniqueness_spans_partitions(
    spark, warehouse, landed
):
    def import_and_run_checks(*readings):
        import_history(warehouse, LINE_STATUS, make_df(spark, "line_status", readings))
        run = run_feed(warehouse, replace(LINE_STATUS, marts=()), landed())
        return (
            run.history_rows,
            run.check_failures,
            [failure.split("(")[0] for failure in run.failed_checks],
        )

    range_checks = ["accepted_values", "assert_status_severity_range"]
    assert import_and_run_checks(reading("2025-03-01T08:00", 99, id=5)) == (
        1,
        2,
        range_checks,
    )
    assert import_and_run_checks(reading("2025-03-02T08:00", 99, id=6)) == (
        2,
        3,
        range_checks,
    )
    raw = warehouse.raw("line_status")
    duplicate_overrides = {
        "ingested_date": lit(date(2025, 3, 9)),
        "status_severity": lit(1),
    }
    raw.append(raw.read([date(2025, 3, 1)]).withColumns(duplicate_overrides))
    assert import_and_run_checks() == (3, 4, [*range_checks, "unique"])
    assert import_and_run_checks(reading("2025-03-10T08:00", 1, id=7)) == (
        4,
        4,
        [*range_checks, "unique"],
    )
    apply_retention(warehouse.raw("line_status"), at("2025-03-10T08:00"), days=5)
    assert import_and_run_checks() == (2, 0, [])


def test_incremental_run_reads_only_new_files_and_rewrites_one_partition(
    warehouse, landed, tmp_path
):
    def land_responses(day, *responses):
        land(
            landed(*responses).coalesce(1),
            f"{tmp_path}/zone [1]/line_status/2025-03-{day:02d}",
        )

    polls = {
        day: response(day, status_document(day), f"2025-03-{day:02d}T08:00")
        for day in range(1, 11)
    }
    for day, poll in polls.items():
        land_responses(day, poll)
    assert (
        run_feeds(warehouse, [LINE_STATUS], f"{tmp_path}/zone [1]")[0].valid_polls == 10
    )
    ledger = warehouse.ledger("line_status")
    raw = warehouse.raw("line_status")

    # Deliberately corrupt a file in an already processed folder, so any run that rereads it fails.
    next(
        (tmp_path / "zone [1]" / "line_status" / "2025-03-01").glob("part-*")
    ).write_text("{")
    land_responses(10, response(11, status_document(1), "2025-03-10T09:00"))
    folder = LandingFolder(
        f"{tmp_path}/zone [1]/line_status", warehouse.state("line_status_landed_files")
    )
    assert [
        Path(file).parent.name for file in next(folder.new_responses()).inputFiles()
    ] == ["2025-03-10"]
    assert (
        run_feeds(warehouse, [LINE_STATUS], f"{tmp_path}/zone [1]")[0].valid_polls == 1
    )
    assert warehouse.ledger("line_status").dates_changed_since(ledger.version) == {
        date(2025, 3, 10)
    }
    assert warehouse.raw("line_status").dates_changed_since(raw.version) == {
        date(2025, 3, 10)
    }

    ledger = warehouse.ledger("line_status")
    land_responses(11, polls[2])
    land_responses(4, response(12, status_document(1), "2025-03-04T09:00"))
    [run] = run_feeds(warehouse, [LINE_STATUS], f"{tmp_path}/zone [1]")
    assert (run.valid_polls, run.history_rows) == (1, 12)
    assert warehouse.ledger("line_status").dates_changed_since(ledger.version) == {
        date(2025, 3, 4)
    }


def test_backlog_is_batched_by_folder_and_interrupted_batch_is_retried(
    warehouse, landed, tmp_path
):
    folder = LandingFolder(
        f"{tmp_path}/landing", warehouse.state("taken", "landed_date")
    )
    Path(folder.path).mkdir()
    assert list(folder.new_responses()) == []
    for day in (1, 2):
        land(
            landed(response(day, []), response(day, [])).repartition(2),
            f"{folder.path}/2025-03-0{day}",
        )
    assert collect_rows(next(folder.new_responses(bytes_per_load=1)), "poll_id") == [
        1,
        1,
    ]
    assert [
        collect_rows(df, "poll_id") for df in folder.new_responses(bytes_per_load=1)
    ] == [[1, 1], [2, 2]]
    assert list(folder.new_responses()) == []


def test_new_ids_increase_monotonically_and_conflicting_imports_are_rejected(
    spark, warehouse, landed
):
    export_df = make_df(spark, "line_status", [reading("07:00", 0, id=10**15)])
    import_history(warehouse, LINE_STATUS, export_df)
    for batch in (1, 2):
        polls = [
            response(1000 * batch + i, status_document(batch, batch))
            for i in range(300)
        ]
        load_polls(warehouse, LINE_STATUS, landed(*polls))

    import_history(warehouse, LINE_STATUS, export_df)
    with pytest.raises(ValueError, match="given to polled rows"):
        import_history(
            warehouse,
            LINE_STATUS,
            make_df(spark, "line_status", [reading("07:00", 0, id=10**15 + 1)]),
        )
    severity_by_id = dict(
        collect_rows(warehouse.raw("line_status").read(), "id", "status_severity")
    )
    assert list(severity_by_id.values()) == [0] + [1] * 600 + [2] * 600


def test_partial_redelivery_of_rejected_poll_inserts_no_rows(
    warehouse, landed, disruptions
):
    valid_response = response(1, {"stationAtcoCode": "A"}, "2025-03-10T23:59")
    load_polls(
        warehouse,
        disruptions,
        landed(valid_response, response(1, None, "2025-03-11T00:01", http_status=500)),
    )
    load_polls(warehouse, disruptions, landed(valid_response))
    assert warehouse.raw("station_disruptions").read().isEmpty()
    ledger_df = warehouse.ledger("station_disruptions").read()
    assert collect_rows(ledger_df, "outcome", "rejected_for") == [
        ("rejected", "http_error")
    ]


def test_late_arriving_poll_revalidates_subsequent_empty_polls(
    warehouse, landed, disruptions
):
    empty_polls_df = landed(
        response(1, [], "2025-03-09T08:00"), response(3, [], "2025-03-11T08:00")
    )
    run = run_feed(warehouse, disruptions, empty_polls_df)
    assert not run.history_valid and not warehouse.mart(STATION_RELIABILITY.name).exists

    assert run_feed(
        warehouse, disruptions, landed(response(2, {"stationAtcoCode": "A"}))
    ).history_valid
    check_results = collect_rows(
        warehouse.ledger("station_disruptions").read(), "poll_id", "failed_checks"
    )
    assert check_results == [(1, "ever_loaded"), (2, ""), (3, "")]
    assert collect_rows(read_mart(warehouse, STATION_RELIABILITY), "station_id") == [
        "a"
    ]


def test_null_station_id_in_history_blocks_mart_build(
    spark, warehouse, landed, disruptions
):
    history_df = make_df(
        spark, "station_disruptions", [notice("2025-01-01T08:00", station_id=None)]
    )
    import_history(warehouse, disruptions, history_df, required=())
    for poll_id in (1, 2):
        assert not run_feed(
            warehouse, disruptions, landed(response(poll_id, {"stationAtcoCode": "A"}))
        ).history_valid
    assert read_mart(warehouse, STATION_RELIABILITY).isEmpty()
    report_df = warehouse.report("station_disruptions_validation").read()
    assert (
        collect_rows(report_df, "ever_loaded", "no_null_station_ids")
        == [(True, False)] * 2
    )


def test_freshness_counts_empty_polls_but_not_rejected_polls(
    warehouse, landed, disruptions
):
    load_polls(
        warehouse,
        disruptions,
        landed(response(1, [], "2025-03-09T23:30"), response(2, "", "00:00")),
    )
    assert overdue_feeds(warehouse, [disruptions, LINE_STATUS], at("00:05")) == [
        "line_status"
    ]
    assert overdue_feeds(warehouse, [disruptions], at("00:06")) == [
        "station_disruptions"
    ]


def test_feed_failure_is_isolated_and_other_feeds_are_registered_in_catalog(
    spark, warehouse, landed, tmp_path
):
    land(landed(response(1, status_document(3))), f"{tmp_path}/line_status")
    land(
        landed(response(1, {"lineId": " 12 ", "timeToStation": 9})),
        f"{tmp_path}/bus_arrivals",
    )
    # Simulate a truncated file in the landing zone.
    (tmp_path / "line_arrivals").mkdir()
    (tmp_path / "line_arrivals" / "poll.json").write_text('{"response_id": 1, "poll_')

    warehouse = replace(warehouse, catalog_prefix="feeds_")
    with pytest.raises(ExceptionGroup, match="1 of 3 feeds failed"):
        run_feeds(warehouse, [LINE_ARRIVALS, LINE_STATUS, BUS_ARRIVALS], str(tmp_path))
    assert collect_rows(
        spark.table("feeds_marts.mart_line_performance"), "health_score"
    ) == [85.0]
    assert collect_rows(spark.table("feeds_raw.bus_arrivals"), "line_id") == [" 12 "]
    assert collect_rows(
        spark.table("feeds_staging.stg_bus_arrivals"),
        "line_id",
        "time_to_station_minutes",
    ) == [("12", 0.2)]
    assert warehouse.raw("line_arrivals").read().isEmpty()
