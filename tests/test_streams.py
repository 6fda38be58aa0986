"""Tests for streaming jobs under restarts, redelivery and late-arriving data."""

from dataclasses import replace
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linepulse.feeds.registry import LINE_STATUS
from linepulse.models.marts import DISRUPTION_TRENDS, LINE_PERFORMANCE
from linepulse.sources.exports import stream_rows
from linepulse.sources.landing import land, stream_landed
from linepulse.streaming import incidents, live
from linepulse.streaming.feeds import feed_stream
from tests.support import (
    Stopped,
    arrow_table,
    at,
    make_df,
    notice,
    prediction,
    reading,
    response,
    collect_rows,
    status_document,
)


class RawStreamSource:
    """A file-based streaming source that tests can append raw rows to."""

    def __init__(self, spark, base_dir, table):
        self._table = table
        self._folder = base_dir / table
        self._folder.mkdir()
        self.stream = stream_rows(spark, str(self._folder), table)

    def add(self, *rows):
        pq.write_table(
            arrow_table(self._table, rows), self._folder / f"{uuid4()}.parquet"
        )


@pytest.fixture
def source(spark, tmp_path):
    return lambda table: RawStreamSource(spark, tmp_path, table)


def drain_with_crash_and_restart(job):
    """Crash after processing a micro-batch but before Spark commits it to the checkpoint, then restart."""

    def process_then_crash(batch_df, batch_id):
        job.on_batch(batch_df, batch_id)
        raise Stopped

    with pytest.raises(StreamingQueryException, match="Stopped"):
        replace(job, on_batch=process_then_crash).drain()
    job.drain()


def test_replayed_batch_is_not_double_counted(warehouse, source):
    status = source("line_status")
    jobs = [
        live.line_performance(warehouse, status.stream),
        live.volume_by_hour(warehouse, {"status": status.stream}),
    ]
    for timestamp in ("08:30", "08:00"):
        status.add(reading(timestamp, 9))
        for job in jobs:
            drain_with_crash_and_restart(job)
    assert collect_rows(
        warehouse.mart(LINE_PERFORMANCE.name).read(), "status_readings"
    ) == [2]
    assert collect_rows(warehouse.mart(live.FEED_VOLUME.name).read()) == [
        ("status", at("08:00"), 2, at("08:30"))
    ]


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_rows(warehouse, source):
    status = source("line_status")
    job = live.volume_by_hour(warehouse, {"status": status.stream})
    for timestamp in ("08:00", "08:15"):
        status.add(reading(timestamp, 1))
        job.drain()
    with pytest.raises(StreamingQueryException, match="started over"):
        replace(job, name="without_checkpoint").drain()


def test_late_notice_merges_two_incidents_across_midnight(warehouse, source):
    notices = source("station_disruptions")
    job = incidents.station_incidents(warehouse, notices.stream)
    notices.add(notice("2025-03-01T08:00"), notice("2025-03-09T23:30"), notice("00:40"))
    job.drain()
    assert collect_rows(incidents.read_incidents(warehouse), "notices") == [1, 1, 1]

    notices.add(notice("00:05"))
    drain_with_crash_and_restart(job)
    assert collect_rows(
        incidents.read_incidents(warehouse), "first_seen", "last_seen", "notices"
    ) == [
        (at("2025-03-01T08:00"), at("2025-03-01T08:00"), 1),
        (at("2025-03-09T23:30"), at("00:40"), 3),
    ]


def test_either_stream_may_run_ahead_of_the_other(warehouse, source):
    status = source("line_status")
    arrivals = source("line_arrivals")
    job = live.service_by_slot(warehouse, status.stream, arrivals.stream)

    def drain_and_collect():
        job.drain()
        return collect_rows(
            live.read_disrupted_service(warehouse),
            "slot_start",
            "predictions",
            "avg_wait_seconds",
        )

    arrivals.add(prediction("08:01", 60), prediction("2025-06-01T08:00", 5))
    assert drain_and_collect() == []
    status.add(reading("08:02", 9), reading("08:03", 7), reading("08:15", 9))
    assert drain_and_collect() == [(at("08:00"), 1, 60.0), (at("08:15"), 0, None)]
    arrivals.add(prediction("08:29", 30))
    assert drain_and_collect() == [(at("08:00"), 1, 60.0), (at("08:15"), 1, 30.0)]


def test_feed_deduplicates_polls_and_excludes_invalid_polls_from_marts(
    spark, warehouse, tmp_path
):
    def land_responses(*responses):
        land(make_df(spark, "status_responses", responses), f"{tmp_path}/landing")

    first_response = response(1, status_document(2), "2025-03-10T08:00")
    land_responses(
        first_response, response(2, status_document(4, 99), "2025-03-10T07:00")
    )
    job = feed_stream(
        warehouse, LINE_STATUS, stream_landed(spark, f"{tmp_path}/landing")
    )
    drain_with_crash_and_restart(job)
    land_responses(first_response, response(3, status_document(8), "2025-03-08T08:00"))
    job.drain()

    assert collect_rows(warehouse.raw("line_status").read(), "status_severity") == [
        2,
        4,
        8,
        99,
    ]
    assert collect_rows(warehouse.ledger("line_status").read(), "outcome") == [
        "invalid",
        "valid",
        "valid",
    ]
    trends_df = warehouse.mart(DISRUPTION_TRENDS.name).read()
    assert collect_rows(trends_df, "peak_severity", "severity_change") == [
        (2, -6.0),
        (8, None),
    ]


def test_started_stream_processes_available_data_and_waits_for_next_trigger(
    warehouse, source
):
    arrivals = source("line_arrivals")
    arrivals.add(
        prediction("08:00", 30), prediction("08:15", 90), prediction("08:15", 60)
    )
    query = live.arrival_board(
        replace(warehouse, catalog_prefix="live_"), arrivals.stream
    ).start()
    try:
        for _ in range(600):
            if query.lastProgress or query.awaitTermination(0.1):
                break
        assert query.isActive
    finally:
        query.stop()
    assert collect_rows(
        warehouse.spark.table("live_marts.arrival_board"), "time_to_station"
    ) == [60]
