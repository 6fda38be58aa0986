"""Sessionize the disruption notices repeated across polls into station incidents with a start and end time."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from linepulse.analysis.arrivals import NOTICE_TTL
from linepulse.functions.clock import micros_between, bucket_index, utc_date
from linepulse.models import staging
from linepulse.operators.frames import collect_timestamp, alias_expressions, union_all
from linepulse.sources.table import Table
from linepulse.sources.warehouse import Warehouse
from linepulse.streaming.batches import StreamJob, bookmark_if_new_batch

INCIDENTS = "station_incidents"

_KEY = ("station_id", "disruption_type")


def station_incidents(
    warehouse: Warehouse, raw_disruptions: DataFrame, max_gap_micros: int = NOTICE_TTL
) -> StreamJob:
    """Build a job that groups notices at most `max_gap_micros` apart into incidents, per station and disruption type.

    Incidents are partitioned by last-seen date, so a batch reprocesses only those that ended
    recently enough for one of its notices to extend or merge them.
    """

    def process_batch(spans: DataFrame, batch_id: int) -> None:
        incidents = _incidents(warehouse)
        affected_dates = set()
        if not (bookmark := bookmark_if_new_batch(incidents, batch_id)):
            return
        if incidents.exists and (
            earliest := collect_timestamp(spans, F.min("first_seen"))
        ):
            affected_dates = incidents.dates_from(
                (earliest - timedelta(microseconds=max_gap_micros)).date()
            )
            spans = union_all([spans, incidents.read(affected_dates)])
        merged_spans = merge_spans(spans, max_gap_micros).withColumn(
            "last_date", utc_date("last_seen")
        )
        incidents.replace(affected_dates, merged_spans, bookmark)

    notices = staging.stage_timestamped_disruptions(raw_disruptions)
    spans = notices.selectExpr(
        *_KEY, "ingested_at AS first_seen", "ingested_at AS last_seen", "1 AS notices"
    )
    return StreamJob(warehouse, INCIDENTS, spans, process_batch, every_minutes=30)


def read_incidents(warehouse: Warehouse) -> DataFrame:
    return _incidents(warehouse).read().drop("last_date")


def merge_spans(spans: DataFrame, max_gap_micros: int) -> DataFrame:
    """Merge spans of the same station and disruption type that overlap or are at most `max_gap_micros` apart.

    Spans that start in the same time bucket of that width always merge, so they are pre-aggregated.
    The window then processes one row per bucket, however many notices a busy station has.
    """
    agg_exprs = alias_expressions(
        {
            "first_seen": F.min("first_seen"),
            "last_seen": F.max("last_seen"),
            "notices": F.sum("notices"),
        }
    )
    window = Window.partitionBy(*_KEY).orderBy("first_seen")
    previous_max_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*_KEY, bucket_index("first_seen", max_gap_micros))
        .agg(*agg_exprs)
        .withColumn(
            "opens", micros_between(previous_max_end, "first_seen") > max_gap_micros
        )
        .withColumn("incident", count_if("opens").over(window))
        .groupBy(*_KEY, "incident")
        .agg(*agg_exprs)
        .drop("incident")
    )


def _incidents(warehouse: Warehouse) -> Table:
    return warehouse.mart(INCIDENTS, "last_date")
