"""The arrivals feed: one document per prediction, i.e. per vehicle and upcoming stop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
)

from linepulse import schemas
from linepulse.feeds.feed import Feed, explode_entries
from linepulse.functions.payload import (
    variant_to_integer,
    parse_iso_timestamp,
    variant_to_string,
)
from linepulse.models import staging
from linepulse.operators.joins import with_group_totals
from linepulse.quality.declared import DECLARED_CHECKS
from linepulse.quality.validators import MIN_LINES

_DOCUMENT_SCHEMA = """struct<
    vehicleId: string,
    lineId: variant,
    lineName: string,
    naptanId: variant,
    stationName: variant,
    platformName: string,
    destinationNaptanId: string,
    destinationName: string,
    timeToStation: variant,
    expectedArrival: string
>"""


def flatten(responses: DataFrame) -> DataFrame:
    """Flatten responses to one entry per prediction.

    A prediction without `timeToStation` is treated as departed. An unparseable arrival time becomes null.
    """
    entry = col("entry")
    entries = explode_entries(responses, col("documents")).withColumn(
        "wait", variant_to_integer(entry.timeToStation, -1)
    )
    return entries.withColumns(
        {
            "vehicle_id": entry.vehicleId,
            "line_id": variant_to_string(entry.lineId, ""),
            "line_name": entry.lineName,
            "station_id": variant_to_string(entry.naptanId, ""),
            "station_name": variant_to_string(entry.stationName, ""),
            "platform_name": entry.platformName,
            "destination_id": entry.destinationNaptanId,
            "destination_name": entry.destinationName,
            "time_to_station": col("wait").try_cast("int"),
            "expected_arrival": parse_iso_timestamp(entry.expectedArrival),
        }
    )


LINE_ARRIVALS = Feed(
    name="line_arrivals",
    every_minutes=15,
    document_type=_DOCUMENT_SCHEMA,
    flatten=flatten,
    # Keep entries with an unparseable wait time, so they reject the poll instead of being filtered out as departed.
    keep="wait IS NULL OR wait >= 0",
    schema=schemas.LINE_ARRIVALS,
    required=("line_id", "station_id", "station_name", "time_to_station"),
    poll_measures={"distinct_lines": "count(DISTINCT row.line_id)"},
    poll_checks={
        "recent_rows_exist": "rows_inserted > 0",
        "sufficient_line_coverage": f"distinct_lines >= {MIN_LINES}",
    },
    staging=staging.line_arrivals,
    staging_checks=DECLARED_CHECKS["stg_line_arrivals"],
)


def counters_per_line(entries: DataFrame) -> DataFrame:
    """Count stored predictions per accepted poll and line, with each poll's stored and filtered totals."""
    line_counts = entries.groupBy("poll_id", col("row.line_id").alias("line_id")).agg(
        count("row").alias("line_rows"),
        count("position").alias("sent"),
        count("fault").alias("faults"),
    )
    with_totals = with_group_totals(
        line_counts,
        ["poll_id"],
        spread_by="line_id",
        poll_rows="sum(line_rows)",
        poll_filtered="sum(sent - line_rows)",
        poll_faults="sum(faults)",
    )
    # Filtered predictions are grouped under a null line_id. Keep that group only if the poll has no stored rows.
    accepted_counts = with_totals.filter(
        "poll_faults = 0 AND (line_rows > 0 OR poll_rows = 0)"
    )
    return accepted_counts.select(
        "poll_id", "line_id", "line_rows", "poll_rows", "poll_filtered"
    )


def summarise_stored_polls(history: DataFrame) -> DataFrame:
    """Aggregate the stored history into one summary row per poll."""
    return history.groupBy("poll_id").agg(
        F.max("ingested_at").alias("polled_at"),
        count("*").alias("row_count"),
        count_if(expr(staging.line_arrivals.keep)).alias("staged_rows"),
        count_if(isnull("expected_arrival")).alias("untimed_rows"),
        count_distinct("line_id").alias("distinct_lines"),
        bool_and("poll_valid").alias("valid"),
    )
