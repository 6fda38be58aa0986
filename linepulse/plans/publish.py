"""Quality gate for line performance: a date partition is published only if its readings pass the checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from linepulse.models import staging
from linepulse.models.marts import LINE_PERFORMANCE
from linepulse.operators.frames import alias_expressions, with_matching_row
from linepulse.plans.incremental import (
    refresh_mart,
    rebuild_date_partitions,
    totals_table,
)
from linepulse.plans.policy import MartPolicy, update_policy
from linepulse.quality.checks import failing_rows
from linepulse.quality.declared import READING_PUBLISH_CHECKS
from linepulse.sources.warehouse import Warehouse

FAILING_READINGS = "unpublished_readings"

_MODEL = "stg_line_status"


def publish_passing_dates(
    warehouse: Warehouse, raw_status_df: DataFrame | None = None
) -> DataFrame:
    """Publish the partitions that pass the checks, and return each date's publish status and stored mart metrics.

    `raw_status_df` must contain complete dates and defaults to the warehouse's raw history. A failing date keeps its
    existing rows, and its failing readings are written to a report. The gate stays enabled for all later jobs.
    """
    update_policy(warehouse, LINE_PERFORMANCE, gated=True)
    if raw_status_df is None:
        refresh_mart(warehouse, LINE_PERFORMANCE)
        raw_status_df = warehouse.raw(LINE_PERFORMANCE.feed).read()
    else:
        rebuild_date_partitions(warehouse, LINE_PERFORMANCE, raw_status_df)
    staged_df = staging.line_status(
        MartPolicy.of(warehouse, LINE_PERFORMANCE).corrected(raw_status_df)
    )
    failing_df = failing_rows(
        {_MODEL: staged_df}, {_MODEL: READING_PUBLISH_CHECKS}, "id", "ingested_date"
    )
    warehouse.report(FAILING_READINGS).overwrite(failing_df)

    measures = {
        "readings": "sum(readings)",
        "failing_rows": "sum(failing)",
        "published": "sum(failing) = 0",
    }
    publish_status_df = (
        totals_table(warehouse, LINE_PERFORMANCE)
        .read()
        .groupBy("ingested_date")
        .agg(*alias_expressions(measures))
    )
    mart_table = warehouse.mart(LINE_PERFORMANCE.name)
    mart_metrics_df = (
        mart_table.read()
        .groupBy("ingested_date")
        .agg(count("*").alias("rows"), F.min("health_score").alias("lowest"))
    )
    return with_matching_row(
        publish_status_df, mart_metrics_df, ["ingested_date"], "stored"
    ).selectExpr(
        *publish_status_df.columns,
        "coalesce(stored.rows, 0) AS mart_rows",
        "stored.lowest AS min_health_score"
    )
