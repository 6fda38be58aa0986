"""Streaming queries, each replayed from a directory of exported tables into a new warehouse.

Each stream is stopped after every batch and restarted from its checkpoint for the next one.
"""

from pyspark.sql import DataFrame, SparkSession

from linepulse.feeds.feed import Feed
from linepulse.feeds.line_arrivals import summarise_stored_polls
from linepulse.feeds.registry import LINE_ARRIVALS, LINE_STATUS, STATION_DISRUPTIONS
from linepulse.models.marts import (
    DISRUPTION_TRENDS,
    LINE_PERFORMANCE,
    STATION_RELIABILITY,
)
from linepulse.plans.feed_run import read_mart
from linepulse.plans.history import open_history
from linepulse.plans.line_states import read_alerts
from linepulse.session import map_concurrently
from linepulse.sources.exports import HISTORIES, RESPONSE_TABLES, read_lookup_tables
from linepulse.sources.replay import NUM_BATCHES, ReplaySource
from linepulse.sources.warehouse import Warehouse
from linepulse.streaming import incidents, live
from linepulse.streaming.batches import StreamJob
from linepulse.streaming.feeds import feed_stream

_SEVERITY_COLUMNS = ("line_id", "status_severity", "ingested_at")


def stream_status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed status polls into raw history and load the valid ones into the daily trends mart."""
    return read_mart(_replay_feed(spark, data_dir, LINE_STATUS), DISRUPTION_TRENDS)


def stream_arrival_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed arrival polls into raw history exactly once and summarise the stored polls."""
    return summarise_stored_polls(
        open_history(_replay_feed(spark, data_dir, LINE_ARRIVALS), LINE_ARRIVALS).read()
    )


def stream_disruption_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed disruption polls into the station reliability mart, using the station name lookup table."""
    return read_mart(
        _replay_feed(spark, data_dir, STATION_DISRUPTIONS), STATION_RELIABILITY
    )


def stream_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the hourly row count and latest ingestion timestamp of each of the three feeds."""
    warehouse = Warehouse.scratch(spark)
    sources = map_concurrently(
        spark,
        lambda table: ReplaySource(spark, data_dir, table, ["ingested_at"]),
        HISTORIES,
    )
    _replay(
        live.volume_by_hour(
            warehouse, {feed: source.stream for feed, source in zip(HISTORIES, sources)}
        ),
        *sources
    )
    return warehouse.mart(live.FEED_VOLUME.name).read()


def stream_line_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly line performance from the status stream."""
    warehouse = Warehouse.scratch(spark)
    source = ReplaySource(
        spark,
        data_dir,
        "line_status",
        [*_SEVERITY_COLUMNS, "line_name", "disruption_category"],
    )
    _replay(live.line_performance(warehouse, source.stream), source)
    return warehouse.mart(LINE_PERFORMANCE.name).read()


def stream_status_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a line becomes disrupted or recovers, correcting alerts as late data arrives."""
    warehouse = Warehouse.scratch(spark)
    source = ReplaySource(spark, data_dir, "line_status", _SEVERITY_COLUMNS)
    _replay(live.status_alerts(warehouse, source.stream), source)
    return read_alerts(warehouse)


def stream_station_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally group repeated station disruption notices into incidents."""
    warehouse = Warehouse.scratch(spark)
    source = ReplaySource(
        spark,
        data_dir,
        "station_disruptions",
        ["station_id", "disruption_type", "ingested_at"],
    )
    _replay(incidents.station_incidents(warehouse, source.stream), source)
    return incidents.read_incidents(warehouse)


def stream_arrival_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live arrival board with the next vehicle for each line and station."""
    warehouse = Warehouse.scratch(spark)
    source = ReplaySource(spark, data_dir, "line_arrivals")
    _replay(live.arrival_board(warehouse, source.stream), source)
    return warehouse.mart(live.ARRIVAL_BOARD).read()


def stream_disrupted_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report remaining service per disrupted line and 15-minute window from the status and arrivals streams."""
    warehouse = Warehouse.scratch(spark)
    columns = {
        "line_status": _SEVERITY_COLUMNS,
        "line_arrivals": ["line_id", "station_id", "time_to_station", "ingested_at"],
    }
    status, arrivals = map_concurrently(
        spark,
        lambda table: ReplaySource(spark, data_dir, table, columns[table]),
        columns,
    )
    _replay(
        live.service_by_slot(warehouse, status.stream, arrivals.stream),
        status,
        arrivals,
    )
    return live.read_disrupted_service(warehouse)


def _replay_feed(spark: SparkSession, data_dir: str, feed: Feed) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    source = ReplaySource(spark, data_dir, RESPONSE_TABLES[feed.name])
    _replay(
        feed_stream(
            warehouse,
            feed.using(read_lookup_tables(spark, data_dir, feed.lists)),
            source.stream,
        ),
        source,
    )
    return warehouse


def _replay(job: StreamJob, *sources: ReplaySource) -> None:
    for batch_index in range(NUM_BATCHES):
        for source in sources:
            source.deliver(batch_index)
        job.drain()
