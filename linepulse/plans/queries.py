"""Job entry points. Each reads a directory of exported tables and writes to a new warehouse in the shared directory."""

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from linepulse.feeds.feed import Feed
from linepulse.feeds.registry import (
    BUS_ARRIVALS,
    CORE_FEEDS,
    LINE_ARRIVALS,
    LINE_STATUS,
    STATION_DISRUPTIONS,
)
from linepulse.functions.clock import utc_date
from linepulse.models import staging
from linepulse.models.marts import (
    DISRUPTION_TRENDS,
    LINE_PERFORMANCE,
    MARTS,
    STATION_RELIABILITY,
    Mart,
)
from linepulse.operators.frames import (
    figures,
    collect_timestamp,
    union_all,
    union_with_label,
    with_matching_row,
)
from linepulse.plans import (
    audit,
    dashboard,
    feed_run,
    history,
    incremental,
    line_states,
    maintenance,
    publish,
    rebuild,
)
from linepulse.plans.incremental import rebuild_mart
from linepulse.session import (
    checkpoint,
    map_concurrently,
    run_concurrently,
    materialize,
)
from linepulse.sources.exports import (
    read_export,
    read_histories,
    read_lookup_tables,
    read_responses,
)
from linepulse.sources.replay import split_into_batches, land_exports
from linepulse.sources.warehouse import Warehouse

# For each mart, the column that counts its source rows and an expression whose sum acts as a checksum.
_MART_METRICS = {
    LINE_PERFORMANCE.name: ("status_readings", "health_score"),
    DISRUPTION_TRENDS.name: ("total_readings", "abs(severity_change)"),
    STATION_RELIABILITY.name: ("total_disruptions", "disruption_rank"),
}


def line_status_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the status feed on top of its exported history, and return the line performance mart."""
    return (
        _seed_warehouse(spark, data_dir, LINE_STATUS).mart(LINE_PERFORMANCE.name).read()
    )


def line_arrivals_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the arrivals feed on top of its exported history, and return the full staged history."""
    return history.staged_history(
        _seed_warehouse(spark, data_dir, LINE_ARRIVALS), LINE_ARRIVALS
    )


def station_disruptions_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the disruptions feed on top of its exported history, and return the station reliability mart."""
    warehouse = _seed_warehouse(
        spark, data_dir, STATION_DISRUPTIONS, required=("station_id",)
    )
    return feed_run.read_mart(warehouse, STATION_RELIABILITY)


def bus_arrivals_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bus feed from an empty history, and return the staged history."""
    warehouse = Warehouse.scratch(spark)
    _land_and_run(warehouse, data_dir, [BUS_ARRIVALS])
    return history.staged_history(warehouse, BUS_ARRIVALS)


def all_feeds_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three core feeds from landing zone to marts, and return the outcome of every poll."""
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    _land_and_run(warehouse, data_dir, CORE_FEEDS)
    ledger_df = feed_run.read_ledger(warehouse, CORE_FEEDS)
    return ledger_df.select(
        "feed", "poll_id", "polled_at", "outcome", "rows_inserted", "failed_checks"
    )


def warehouse_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five jobs in sequence on one warehouse, and summarise its views after each."""
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    feeds = (LINE_STATUS, STATION_DISRUPTIONS)
    batches_by_feed = {
        feed.name: _split_at_last_date(read_export(spark, data_dir, feed.name))
        for feed in feeds
    }

    def rebuild_marts(feed: Feed) -> None:
        incremental.store_marts(warehouse, feed.marts)

    def run_initial_load(feed: Feed) -> None:
        history.import_history(
            warehouse, feed, batches_by_feed[feed.name][0], required=()
        )
        rebuild_marts(feed)

    def run_incremental_merge(feed: Feed) -> None:
        incremental.merge_into_marts(
            warehouse, feed.marts, batches_by_feed[feed.name][1]
        )

    def run_repairs() -> None:
        run_concurrently(
            spark,
            lambda: maintenance.backfill_station_names(
                warehouse, read_export(spark, data_dir, "station_names")
            ),
            lambda: rebuild.reprocess_line_performance(warehouse),
        )

    def run_retention() -> None:
        latest_timestamp = maintenance.latest_ingested_at(
            warehouse.raw(feed.name) for feed in feeds
        )
        for feed in feeds:
            maintenance.apply_retention(
                warehouse.raw(feed.name), latest_timestamp or datetime.now(UTC)
            )
        map_concurrently(spark, rebuild_marts, feeds)

    stages = {
        "build": lambda: map_concurrently(spark, run_initial_load, feeds),
        "merge": lambda: map_concurrently(spark, run_incremental_merge, feeds),
        "repair": run_repairs,
        "run": lambda: _land_and_run(warehouse, data_dir, [LINE_STATUS]),
        "retention": run_retention,
    }
    summaries = {}
    for stage, job in stages.items():
        job()
        summaries[stage] = checkpoint(_summarise_views(warehouse, feeds))
    return union_with_label(summaries, "stage")


def stored_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare as-of status lookups on a stored history before and after loading the landed polls into it."""
    warehouse = Warehouse.scratch(spark)
    lookups_df = read_export(spark, data_dir, "status_lookups")
    history.import_history(
        warehouse, LINE_STATUS, read_export(spark, data_dir, "line_status"), required=()
    )
    version = warehouse.raw(LINE_STATUS.name).version
    before_df = materialize(
        audit.analyse(warehouse, "status_as_of", lookups_df, with_texts=False)
    )
    history.load_polls(
        warehouse, LINE_STATUS, read_responses(spark, data_dir, "line_status")
    )
    return audit.compare_lookup_results(
        before_df,
        audit.recompute_status_lookups(warehouse, before_df, version, with_texts=False),
    )


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all nine models and run their checks; return row and failed check counts per model."""
    return rebuild.rebuild(Warehouse.scratch(spark), read_histories(spark, data_dir))


def reprocess_line_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild line performance without out-of-range severities and replayed rows, and return the differences."""
    warehouse = Warehouse.scratch(spark)
    raw_df = read_export(spark, data_dir, "line_status")
    rebuild_mart(warehouse, LINE_PERFORMANCE, raw_df)
    return rebuild.reprocess_line_performance(warehouse, raw_df)


def gated_mart_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish line performance for the dates whose readings pass the checks; return each date's publish status."""
    return publish.publish_passing_dates(
        Warehouse.scratch(spark), read_export(spark, data_dir, "line_status")
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, write every dashboard panel from them, and return the headline metrics."""
    warehouse = Warehouse.scratch(spark)
    histories = read_histories(spark, data_dir, {mart.feed for mart in MARTS.values()})
    map_concurrently(
        spark,
        lambda mart: rebuild_mart(warehouse, mart, histories[mart.feed]),
        MARTS.values(),
    )
    return dashboard.refresh_dashboard(warehouse, histories["line_status"])


def raw_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the three histories, quarantining rows with a missing required value; return the counts per date."""
    warehouse = Warehouse.scratch(spark)

    def import_feed(feed: Feed) -> DataFrame:
        history.import_history(warehouse, feed, read_export(spark, data_dir, feed.name))
        return history.import_summary(warehouse, feed)

    return _union_core_feed_results(map_concurrently(spark, import_feed, CORE_FEEDS))


def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the three histories, delete rows over 90 days older than their latest row, and return the counts per date."""
    warehouse = Warehouse.scratch(spark)
    histories = read_histories(spark, data_dir)
    as_of = collect_timestamp(
        union_all(histories.values()), F.max("ingested_at")
    ) or datetime.now(UTC)

    def import_and_apply_retention(feed: Feed) -> DataFrame:
        history.import_history(warehouse, feed, histories[feed.name], required=())
        return maintenance.apply_retention(warehouse.raw(feed.name), as_of)

    return _union_core_feed_results(
        map_concurrently(spark, import_and_apply_retention, CORE_FEEDS)
    )


def compact_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the arrivals history in batches and compact it; return row statistics and file counts per date."""
    warehouse = Warehouse.scratch(spark)
    for batch_df in split_into_batches(read_export(spark, data_dir, "line_arrivals")):
        history.import_history(warehouse, LINE_ARRIVALS, batch_df, required=())
    raw_table = warehouse.raw("line_arrivals")
    file_counts_df = maintenance.compact(raw_table)
    row_stats_df = (
        raw_table.read()
        .groupBy("ingested_date")
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.sum("time_to_station").alias("seconds_total"),
        )
    )
    joined_df = with_matching_row(
        row_stats_df, file_counts_df, ["ingested_date"], "files"
    )
    return joined_df.select(
        *row_stats_df.columns, "files.files_before", "files.files_after"
    )


def backfill_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the disruptions history, backfill station names from the lookup table, and return the rebuilt mart."""
    warehouse = Warehouse.scratch(spark)
    notices_df = read_export(spark, data_dir, "station_disruptions")
    history.import_history(warehouse, STATION_DISRUPTIONS, notices_df, required=())
    return maintenance.backfill_station_names(
        warehouse, read_export(spark, data_dir, "station_names")
    )


def line_performance_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge readings inserted since the latest date began into line performance; return the mart with change types."""
    return _merge_last_date(spark, data_dir, LINE_PERFORMANCE)


def disruption_trends_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge readings inserted since the latest date began into disruption trends; return the mart with change types."""
    return _merge_last_date(spark, data_dir, DISRUPTION_TRENDS)


def station_reliability_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge notices inserted since the latest date began into station reliability; return the mart with change types."""
    return _merge_last_date(spark, data_dir, STATION_RELIABILITY)


def current_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the status history in batches into a table of each line's latest status."""
    warehouse = Warehouse.scratch(spark)
    for batch_df in split_into_batches(read_export(spark, data_dir, "line_status")):
        line_states.upsert_current_status(warehouse, staging.dated_readings(batch_df))
    return line_states.read_current_status(warehouse)


def line_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the status history, in two batches, into each line's periods of constant severity."""
    warehouse = Warehouse.scratch(spark)
    for batch_df in _split_at_last_date(read_export(spark, data_dir, "line_status")):
        line_states.merge_periods(warehouse, staging.dated_readings(batch_df))
    return line_states.read_periods(warehouse)


def _seed_warehouse(
    spark: SparkSession, data_dir: str, feed: Feed, required: tuple[str, ...] = ()
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    landing_zone, _ = run_concurrently(
        spark,
        lambda: land_exports(spark, data_dir, [feed.name]),
        lambda: history.import_history(
            warehouse, feed, read_export(spark, data_dir, feed.name), required
        ),
    )
    feed_run.run_feeds(
        warehouse,
        [feed.using(read_lookup_tables(spark, data_dir, feed.lists))],
        landing_zone,
    )
    return warehouse


def _land_and_run(warehouse: Warehouse, data_dir: str, feeds: Iterable[Feed]) -> None:
    feeds = [
        feed.using(read_lookup_tables(warehouse.spark, data_dir, feed.lists))
        for feed in feeds
    ]
    feed_run.run_feeds(
        warehouse,
        feeds,
        land_exports(warehouse.spark, data_dir, [feed.name for feed in feeds]),
    )


def _summarise_views(warehouse: Warehouse, feeds: Iterable[Feed]) -> DataFrame:
    """Return row counts for the feeds' raw histories and metrics for every mart, querying their views with SQL."""
    sql_fragments = {
        f"raw_{feed.name}": f"FROM {warehouse.view_name('raw', feed.name)}"
        for feed in feeds
    }
    for mart_name, (count_column, checksum_expr) in _MART_METRICS.items():
        aggregates_sql = f"nvl(sum({count_column}), 0) AS rows_covered, double(nvl(sum({checksum_expr}::decimal(28, 2)), 0)) AS value_total"
        sql_fragments[mart_name] = (
            f", {aggregates_sql} FROM {warehouse.view_name('marts', mart_name)}"
        )
    summaries = {
        model: warehouse.spark.sql(f"SELECT count(*) AS row_count {fragment}")
        for model, fragment in sql_fragments.items()
    }
    return union_with_label(summaries, "model")


def _union_core_feed_results(results: list[DataFrame]) -> DataFrame:
    return union_with_label(
        {feed.name: result_df for feed, result_df in zip(CORE_FEEDS, results)}, "feed"
    )


def _merge_last_date(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    initial_df, incremental_df = _split_at_last_date(
        read_export(spark, data_dir, mart.feed)
    )
    incremental.merge_new_rows(warehouse, mart, initial_df)
    previous_snapshot = warehouse.mart(mart.name)
    incremental.merge_new_rows(warehouse, mart, incremental_df)
    return incremental.with_change_type(
        previous_snapshot, warehouse.mart(mart.name), mart.key
    )


def _split_at_last_date(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split at the latest date's lowest id, returning the rows below that id and the rows at or above it."""
    min_ids_df = raw_df.groupBy(utc_date("ingested_at").alias("day")).agg(
        F.min("id").alias("id")
    )
    first_new_id = figures(min_ids_df, id="max_by(id, day)").id
    is_new = lit(False) if first_new_id is None else col("id") >= first_new_id
    return raw_df.filter(~is_new), raw_df.filter(is_new)
