"""Repeated feed runs skip already processed data without changing what they store or report."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from linepulse.feeds.registry import LINE_STATUS, STATION_DISRUPTIONS
from linepulse.functions.clock import utc_date
from linepulse.plans import history
from linepulse.plans.feed_run import run_feed
from linepulse.plans.history import load_polls, open_history
from linepulse.quality.checks import check_report, unique
from linepulse.quality.standing import IncrementalChecks
from tests.support import (
    Stopped,
    folders_read,
    make_df,
    reading,
    response,
    collect_rows,
    status_document,
    fail_before_publish,
)


@pytest.fixture
def load(spark, warehouse):
    return lambda *responses: +load_polls(
        warehouse, LINE_STATUS, make_df(spark, "status_responses", responses)
    )


def severities(warehouse):
    return collect_rows(warehouse.raw("line_status").read(), "status_severity")


def test_batch_is_parsed_only_if_it_contains_new_poll(warehouse, load):
    responses = [response(1, status_document(3)), response(2, None)]
    assert load(*responses) == {"valid": 1, "rejected": 1, "rows": 1}
    with patch.object(history, "entries_of", wraps=history.entries_of) as parse_spy:
        assert load(*responses, *responses) == load() == {}
    assert not parse_spy.called
    assert load(
        *responses, response(3, status_document(4)), response(None, status_document(5))
    ) == {"valid": 2, "rows": 2}
    assert severities(warehouse) == [3, 4, 5]


def test_run_checks_only_newly_added_rows(spark, warehouse):
    feed = replace(
        STATION_DISRUPTIONS.using(
            {"station_names": make_df(spark, "station_names", [])}
        ),
        marts=(),
    )
    polls = [
        make_df(
            spark, "disruption_responses", [response(poll_id, {"stationAtcoCode": "A"})]
        )
        for poll_id in (1, 2)
    ]
    run_feed(warehouse, feed, polls[0])
    existing_folders = warehouse.raw(feed.name).folders()
    with folders_read(f"raw/{feed.name}") as scanned_folders:
        run = run_feed(warehouse, feed, polls[1])
    assert (run.outcome, run.history_rows) == ("success", 2)
    assert scanned_folders and not set(scanned_folders) & set(existing_folders)


def test_retrying_interrupted_load_after_other_loads_adds_no_duplicates(
    warehouse, load
):
    retried_response = response(1, status_document(3))
    with fail_before_publish("ledger/line_status"), pytest.raises(Stopped):
        load(retried_response)
    load(response(2, status_document(4)))
    load(retried_response)
    assert severities(warehouse) == [3, 4]


def test_redelivered_poll_with_response_after_midnight_adds_no_rows(warehouse, load):
    first_response = response(1, status_document(3), "23:59")
    load(first_response)
    load(first_response, response(1, status_document(4), "2025-03-11T00:01"))
    assert severities(warehouse) == [3]


@pytest.mark.parametrize(
    "checks",
    [LINE_STATUS.staging_checks, (unique("status_severity"),)],
    ids=["id", "other"],
)
def test_incremental_checks_match_full_check_after_every_append(
    spark, warehouse, checks
):
    feed = replace(LINE_STATUS, staging_checks=checks)
    earlier_ts = "2025-03-01T08:00"
    batches = [
        [
            reading("08:00", 99, id=1),
            reading("08:00", None, id=1),
            reading(None, 1, id=None),
        ],
        [
            reading("08:00", 99, id=70),
            reading(earlier_ts, 1, id=71),
            reading(None, 1, id=71),
        ],
        [
            reading("2025-03-02T08:00", 2, id=70),
            reading(earlier_ts, -1, id=-3),
            reading(earlier_ts, 99, None, id=72),
        ],
    ]
    raw_table = open_history(warehouse, feed)
    metadata_cols = {
        "poll_id": lit(None),
        "poll_valid": lit(None),
        "ingested_date": utc_date("ingested_at"),
    }
    for rows in batches:
        raw_table.append(make_df(spark, "line_status", rows).withColumns(metadata_cols))
        incremental_checks = IncrementalChecks(warehouse, feed)
        incremental_checks.update()
        expected_df = check_report(
            {"stg_line_status": feed.staging(raw_table.read())},
            {"stg_line_status": checks},
        )
        assert collect_rows(incremental_checks.report()) == collect_rows(expected_df)
        assert incremental_checks.history_rows() == raw_table.read().count()
