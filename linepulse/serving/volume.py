"""Feed volume metrics for monitoring ingestion health."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from linepulse.functions.clock import HOUR, slot_start
from linepulse.operators.frames import union_with_label


def volume_by_hour(raw: DataFrame) -> DataFrame:
    """Count unfiltered raw rows per UTC hour. Rows with a null timestamp are grouped under a null hour."""
    return raw.groupBy(slot_start("ingested_at", HOUR).alias("hour")).agg(
        count("*").alias("row_count")
    )


def row_counts(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and ingestion time range of each feed's raw history, including empty feeds."""
    measures = [
        count("*").alias("row_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    ]
    return union_with_label(
        {feed: df.agg(*measures) for feed, df in histories.items()}, "feed"
    )
