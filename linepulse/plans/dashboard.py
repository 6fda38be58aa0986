"""Serving job that builds the data for each dashboard panel from the stored marts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from linepulse.functions.scores import SERVICE_BANDS
from linepulse.models.marts import (
    DISRUPTION_TRENDS,
    LINE_PERFORMANCE,
    STATION_RELIABILITY,
)
from linepulse.operators.frames import union_all
from linepulse.serving import lines, stations, volume
from linepulse.session import checkpoint, map_concurrently
from linepulse.sources.warehouse import Warehouse


def refresh_dashboard(warehouse: Warehouse, raw_status_df: DataFrame) -> DataFrame:
    """Overwrite every panel table and return the headline metrics.

    Each mart is opened once, so all panels use the same snapshot even while a feed is running.
    The source mart versions are recorded in each panel's `marks` metadata.
    """
    marts = [
        warehouse.mart(mart.name)
        for mart in (LINE_PERFORMANCE, DISRUPTION_TRENDS, STATION_RELIABILITY)
    ]
    versions = {mart.name: mart.version for mart in marts}
    performance_df, trends_df, reliability_df = map_concurrently(
        warehouse.spark, lambda mart: mart.read(), marts
    )
    latest_df = checkpoint(lines.latest_line_performance(performance_df))
    builders = {
        "line_cards": lambda: lines.line_cards(latest_df),
        "line_disruption_summary": lambda: lines.line_disruption_summary(trends_df),
        "most_disrupted_stations": lambda: stations.most_disrupted(reliability_df),
        "severity_heatmap_latest": lambda: lines.severity_cells(latest_df),
        "raw_volume_by_hour": lambda: volume.volume_by_hour(raw_status_df),
        "headline": lambda: headline(latest_df, raw_status_df, reliability_df),
    }
    map_concurrently(
        warehouse.spark,
        lambda name: warehouse.panel(name).overwrite(builders[name](), versions),
        builders,
    )
    return warehouse.panel("headline").read()


def headline(
    latest_df: DataFrame, raw_status_df: DataFrame, reliability_df: DataFrame
) -> DataFrame:
    """Return one row of counts: monitored lines, lines outside the best band, all ingested status rows and stations."""
    metric_dfs = {
        "lines_monitored": latest_df,
        "lines_with_issues": latest_df.filter(
            ~col("service_status").eqNullSafe(SERVICE_BANDS[0])
        ),
        "status_rows": raw_status_df,
        "stations_listed": reliability_df,
    }
    flags_df = union_all(
        df.select(lit(True).alias(name)) for name, df in metric_dfs.items()
    )
    return flags_df.agg(*(count(name).alias(name) for name in metric_dfs))
