"""Live tables maintained incrementally from streams of raw rows.

Each stream selects only the columns its table needs before `foreachBatch`, because
Spark cannot prune columns across that boundary.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, try_divide

from linepulse.functions.clock import HOUR, MINUTE, slot_start, utc_date
from linepulse.functions.scores import DEFAULT_SCORING, Scoring
from linepulse.models import staging
from linepulse.models.marts import LINE_PERFORMANCE
from linepulse.models.totals import Totals
from linepulse.operators.frames import top_row_per_key, union_all, union_with_label
from linepulse.operators.joins import latest_rows_per_key
from linepulse.plans.incremental import (
    merge_rows,
    merge_into_totals,
    refresh_from_totals,
    has_history,
    merge_new_rows,
    totals_table,
)
from linepulse.plans.line_states import ALERTS, merge_alerts
from linepulse.sources.warehouse import Warehouse
from linepulse.streaming.batches import StreamJob, bookmark_if_new_batch

ARRIVAL_BOARD = "arrival_board"

FEED_VOLUME = Totals(
    "feed_volume_by_hour",
    keys=("feed", "hour"),
    measures={"row_count": F.sum, "last_ingested_at": F.max},
)
_LINE_SLOTS = Totals(
    "line_service_by_slot",
    keys=("line_id", "slot_start", "slot_date"),
    measures={"peak_severity": F.max, "predictions": F.sum, "wait_total": F.sum},
    date_column="slot_date",
)


def volume_by_hour(warehouse: Warehouse, streams: Mapping[str, DataFrame]) -> StreamJob:
    """Build a job that maintains the row count and latest ingestion timestamp per feed and hour."""
    timestamps = union_with_label(
        {feed: df.select("ingested_at").dropna() for feed, df in streams.items()},
        "feed",
    )
    volume_df = timestamps.select(
        "feed", slot_start("ingested_at", HOUR), lit(1), "ingested_at"
    ).toDF(*FEED_VOLUME.columns)
    return _build_merge_job(warehouse, FEED_VOLUME.name, volume_df, FEED_VOLUME.combine)


def line_performance(warehouse: Warehouse, raw_status: DataFrame) -> StreamJob:
    """Build a job that maintains the hourly performance mart, including the current partial hour.

    Rows are also appended to raw history, if it exists.
    """
    mart = LINE_PERFORMANCE
    timestamped_df = raw_status.filter("ingested_at IS NOT NULL")
    if has_history(warehouse, mart):
        return StreamJob(
            warehouse,
            mart.name,
            timestamped_df,
            lambda batch_df, _: merge_new_rows(warehouse, mart, batch_df),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if bookmark := bookmark_if_new_batch(totals_table(warehouse, mart), batch_id):
            merge_into_totals(warehouse, mart, batch_df, bookmark)
        refresh_from_totals(warehouse, mart)

    return StreamJob(
        warehouse,
        mart.name,
        mart.measure(timestamped_df, mart.scoring).select(*mart.totals.columns),
        process_batch,
    )


def status_alerts(
    warehouse: Warehouse, raw_status: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> StreamJob:
    """Build a job that records when each line became disrupted or recovered."""
    readings = staging.dated_readings(raw_status).select(
        "line_id", "ingested_at", "ingested_date", "status_severity"
    )
    return StreamJob(
        warehouse,
        ALERTS,
        readings,
        lambda batch_df, _: merge_alerts(warehouse, batch_df, scoring),
    )


def arrival_board(warehouse: Warehouse, raw_arrivals: DataFrame) -> StreamJob:
    """Build a job that tracks the next vehicle per line and station: the shortest wait in that stop's latest poll."""

    def select_next_vehicle(df: DataFrame) -> DataFrame:
        stop_keys = ["line_id", "station_id"]
        latest_poll = latest_rows_per_key(
            df, stop_keys, "ingested_at", spread_by="prediction_id"
        )
        return top_row_per_key(
            latest_poll,
            stop_keys,
            [-col("time_to_station"), bitwise_not("prediction_id")],
        )

    predictions = staging.stage_timestamped_arrivals(raw_arrivals).selectExpr(
        "line_id",
        "station_id",
        "id AS prediction_id",
        "vehicle_id",
        "platform_name",
        "destination_name",
        "time_to_station_seconds AS time_to_station",
        "expected_arrival",
        "ingested_at",
    )
    return _build_merge_job(warehouse, ARRIVAL_BOARD, predictions, select_next_vehicle)


def service_by_slot(
    warehouse: Warehouse, raw_status: DataFrame, raw_arrivals: DataFrame
) -> StreamJob:
    """Build a job that maintains each line's peak severity and predicted wait times per 15-minute slot.

    The streams are unioned and aggregated instead of joined, so either may lag arbitrarily far behind,
    and status readings never fan out across individual predictions.
    """
    slot_keys = [
        col("line_id"),
        slot_start("ingested_at", 15 * MINUTE).alias("slot_start"),
        utc_date("ingested_at").alias("slot_date"),
    ]
    severities = staging.dated_readings(raw_status).select(
        *slot_keys,
        col("status_severity").alias("peak_severity"),
        lit(0).alias("predictions"),
    )
    wait_times = staging.stage_timestamped_arrivals(raw_arrivals).select(
        *slot_keys,
        lit(1).alias("predictions"),
        col("time_to_station_seconds").alias("wait_total"),
    )
    combined_df = union_all([severities, wait_times])
    return _build_merge_job(
        warehouse,
        _LINE_SLOTS.name,
        combined_df,
        _LINE_SLOTS.combine,
        _LINE_SLOTS.date_column,
    )


def read_disrupted_service(
    warehouse: Warehouse, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Read the `service_by_slot` metrics for the 15-minute slots in which a line was disrupted."""
    disrupted_slots = (
        warehouse.mart(_LINE_SLOTS.name)
        .read()
        .filter(scoring.is_disrupted(col("peak_severity")))
    )
    mean_wait = try_divide("wait_total", "predictions").alias("avg_wait_seconds")
    return disrupted_slots.select(
        "line_id", "slot_start", "peak_severity", "predictions", mean_wait
    )


def _build_merge_job(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    date_column: str | None = None,
) -> StreamJob:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = warehouse.mart(name, date_column)
        if bookmark := bookmark_if_new_batch(table, batch_id):
            merge_rows(table, batch_df, merge_fn, bookmark)

    return StreamJob(warehouse, name, stream_df, process_batch)
