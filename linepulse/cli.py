"""The command line. A command exits with 1 if what it checked did not pass, so that a scheduler can act on it."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from linepulse import schemas
from linepulse.feeds.feed import Feed
from linepulse.feeds.registry import CORE_FEEDS, FEEDS
from linepulse.models.layers import STAGING_SOURCES, define_views
from linepulse.models.marts import MARTS
from linepulse.plans import (
    audit,
    catalog,
    dashboard,
    feed_run,
    history,
    maintenance,
    policy,
    publish,
    rebuild,
)
from linepulse.quality.checks import ChecksFailed, check_report, require_passing
from linepulse.quality.declared import DECLARED_CHECKS
from linepulse.quality.validators import VALIDATORS
from linepulse.queries import QUERIES
from linepulse.session import build_session, checkpoint, map_concurrently
from linepulse.sources.exports import (
    HISTORIES,
    read_export,
    read_lookup_tables,
    stream_rows,
)
from linepulse.sources.landing import stream_landed
from linepulse.sources.warehouse import NAMESPACES, Warehouse
from linepulse.streaming import incidents, live
from linepulse.streaming.batches import StreamJob
from linepulse.streaming.feeds import feed_stream

log = logging.getLogger(__name__)

# Each live table, from a warehouse and a function that gives a feed's raw rows as a stream.
_LIVE_TABLES: dict[
    str, Callable[[Warehouse, Callable[[str], DataFrame]], StreamJob]
] = {
    "volume": lambda warehouse, rows: live.volume_by_hour(
        warehouse, {feed: rows(feed) for feed in HISTORIES}
    ),
    "line-performance": lambda warehouse, rows: live.line_performance(
        warehouse, rows("line_status")
    ),
    "alerts": lambda warehouse, rows: live.status_alerts(
        warehouse, rows("line_status")
    ),
    "arrival-board": lambda warehouse, rows: live.arrival_board(
        warehouse, rows("line_arrivals")
    ),
    "service": lambda warehouse, rows: live.service_by_slot(
        warehouse, rows("line_status"), rows("line_arrivals")
    ),
    "incidents": lambda warehouse, rows: incidents.station_incidents(
        warehouse, rows("station_disruptions")
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("linepulse").setLevel(logging.INFO)
    spark = spark or build_session()
    if options.command is _query:
        _query(spark, options)
        return 0
    warehouse = Warehouse(spark, options.warehouse, options.catalog_prefix)
    catalog.refresh_views(warehouse, FEEDS.values())
    try:
        options.command(warehouse, options)
    except ChecksFailed as failure:
        log.error("failed: %s", failure)
        return 1
    return 0


def _import(warehouse: Warehouse, options: Namespace) -> None:
    """Load exported history into the raw tables."""
    for feed in _feeds(options):
        history.import_history(
            warehouse, feed, read_export(warehouse.spark, options.exports, feed.name)
        )


def _run(warehouse: Warehouse, options: Namespace) -> None:
    """Take newly landed polls to raw history and the marts. Fails unless all are valid and all checks pass."""
    runs = feed_run.run_feeds(
        warehouse, _feeds_with_lists(warehouse.spark, options), options.landing
    )
    feed_run.require_success(runs)


def _stream(warehouse: Warehouse, options: Namespace) -> None:
    """Run feeds continuously as their polls land."""
    jobs = [
        feed_stream(
            warehouse,
            feed,
            stream_landed(warehouse.spark, f"{options.landing}/{feed.name}"),
        )
        for feed in _feeds_with_lists(warehouse.spark, options)
    ]
    _run_streams(warehouse.spark, jobs, options.drain)


def _live(warehouse: Warehouse, options: Namespace) -> None:
    """Keep a live table current from folders of raw rows."""

    def rows(feed: str) -> DataFrame:
        return stream_rows(warehouse.spark, f"{options.rows}/{feed}", feed)

    job = _LIVE_TABLES[options.table](warehouse, rows)
    _run_streams(warehouse.spark, [job], options.drain)


def _rebuild(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild models in full from raw history, and report their checks."""
    if options.plain:
        for model in MARTS.keys() & set(rebuild.select_models(options.select)):
            policy.update_policy(warehouse, MARTS[model], correction=None, gated=False)
    _show(rebuild.rebuild(warehouse, selection=options.select))


def _reprocess(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild line performance under a correction, which later jobs keep."""
    _show(rebuild.reprocess_line_performance(warehouse, correction=options.correction))


def _check(warehouse: Warehouse, _: Namespace) -> None:
    """Run the declared checks on raw history, its staging and the stored marts."""
    marts = {
        table.name: table.read()
        for table in warehouse.tables("marts")
        if table.name in MARTS
    }
    models = define_views(rebuild.read_stored_histories(warehouse)) | marts
    report = checkpoint(check_report(models, DECLARED_CHECKS, STAGING_SOURCES))
    _show(report.orderBy("passed", "model", "check_name", "column_name"))
    require_passing(report)


def _validate(warehouse: Warehouse, options: Namespace) -> None:
    """Check that each feed's latest rows are sound."""

    def is_valid(feed: Feed) -> bool:
        verdict = VALIDATORS[feed.name](
            history.open_history(warehouse, feed).read(), options.as_of
        ).first()
        log.info("%s: %s", feed.name, verdict.asDict())
        return verdict.valid

    if invalid := [feed.name for feed in _feeds(options) if not is_valid(feed)]:
        raise ChecksFailed(f"validation of {', '.join(invalid)} at {options.as_of}")


def _freshness(warehouse: Warehouse, options: Namespace) -> None:
    """Check that no feed's next poll is overdue."""
    if overdue := feed_run.overdue_feeds(warehouse, _feeds(options), options.as_of):
        raise ChecksFailed(f"no recent poll of {', '.join(overdue)} at {options.as_of}")


def _publish(warehouse: Warehouse, _: Namespace) -> None:
    """Publish line performance for the dates that pass the checks, now and in later jobs."""
    _show(publish.publish_passing_dates(warehouse).filter("NOT published"))


def _dashboard(warehouse: Warehouse, _: Namespace) -> None:
    """Write the dashboard's panels from the stored marts."""
    _show(dashboard.refresh_dashboard(warehouse, warehouse.raw("line_status").read()))


def _compact(warehouse: Warehouse, _: Namespace) -> None:
    """Merge the small files of every raw table."""
    for raw in warehouse.tables("raw"):
        maintenance.compact(raw)


def _expire(warehouse: Warehouse, options: Namespace) -> None:
    """Delete old rows from every raw table."""
    for raw in warehouse.tables("raw"):
        maintenance.apply_retention(raw, options.as_of, options.days)


def _backfill_names(warehouse: Warehouse, options: Namespace) -> None:
    """Repair stored station names from the controlled list."""
    maintenance.backfill_station_names(
        warehouse, read_export(warehouse.spark, options.lists, "station_names")
    )


def _retired(warehouse: Warehouse, _: Namespace) -> None:
    """List the data folders that no table uses any more."""
    for namespace in NAMESPACES:
        for table in warehouse.tables(namespace):
            for folder in table.retired_folders():
                print(folder)


def _sql(warehouse: Warehouse, options: Namespace) -> None:
    """Run a statement over the warehouse's tables, such as marts.mart_line_performance."""
    catalog.refresh_views(
        Warehouse(warehouse.spark, warehouse.root, warehouse.catalog_prefix or ""),
        FEEDS.values(),
    )
    _write_or_show(warehouse.spark.sql(options.statement), options.output)


def _analyse(warehouse: Warehouse, options: Namespace) -> None:
    """Run an analysis, such as status_as_of, over the stored history."""
    if options.name == "status_as_of" and not options.questions:
        raise SystemExit("linepulse: status_as_of needs --questions")
    reader = warehouse.spark.read.schema(schemas.STATUS_LOOKUPS)
    questions = reader.parquet(options.questions) if options.questions else None
    _write_or_show(audit.analyse(warehouse, options.name, questions), options.output)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query over a folder of exported tables."""
    _write_or_show(QUERIES[options.name](spark, options.exports), options.output)


def _feeds(options: Namespace) -> list[Feed]:
    return (
        [FEEDS[name] for name in dict.fromkeys(options.feed)]
        if options.feed
        else list(CORE_FEEDS)
    )


def _feeds_with_lists(spark: SparkSession, options: Namespace) -> list[Feed]:
    feeds = _feeds(options)
    if not options.lists and (
        needed := [name for feed in feeds for name in feed.lists]
    ):
        raise SystemExit(
            f"linepulse: --lists must name the folder that holds {', '.join(needed)}"
        )
    return [
        feed.using(read_lookup_tables(spark, options.lists, feed.lists))
        for feed in feeds
    ]


def _run_streams(spark: SparkSession, jobs: list[StreamJob], drain: bool) -> None:
    """Drain the streams, or run them until one fails, so that whatever supervises the process notices."""
    if drain:
        map_concurrently(spark, StreamJob.drain, jobs)
        return
    for job in jobs:
        job.start()
    spark.streams.awaitAnyTermination()


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        _show(result)


def _show(result: DataFrame) -> None:
    result.show(50, truncate=60)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linepulse", description="Transit reliability analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = {
        "--warehouse": {"required": True, "help": "root folder of the warehouse"},
        "--catalog-prefix": {
            "help": "keep views in the catalog's <prefix>raw, <prefix>staging and <prefix>marts"
        },
        "--exports": {"required": True, "help": "folder of exported tables"},
        "--landing": {
            "required": True,
            "help": "folder with a subfolder of landed responses per feed",
        },
        "--lists": {"help": "folder that holds station_names.parquet"},
        "--feed": {
            "action": "append",
            "choices": FEEDS,
            "help": "may be repeated; default: the three core feeds",
        },
        "--drain": {
            "action": "store_true",
            "help": "stop once everything that has arrived is processed",
        },
        "--as-of": {
            "type": _instant,
            "default": datetime.now(UTC),
            "help": "ISO 8601, UTC unless zoned; default: now",
        },
        "--output": {
            "help": "new folder for the whole result as Parquet; default: show its first rows"
        },
    }

    def command(
        action: Callable, *flags: str, in_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        own = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        own.set_defaults(command=action)
        for flag in (
            ("--warehouse", "--catalog-prefix", *flags) if in_warehouse else flags
        ):
            own.add_argument(flag, **shared[flag])
        return own

    core_feed = shared["--feed"] | {"choices": HISTORIES}
    command(_import, "--exports").add_argument("--feed", **core_feed)
    command(_run, "--landing", "--lists", "--feed")
    command(_stream, "--landing", "--lists", "--feed", "--drain")
    live_table = command(_live, "--drain")
    live_table.add_argument("table", choices=_LIVE_TABLES)
    live_table.add_argument(
        "--rows",
        required=True,
        help="folder with a subfolder of Parquet raw rows per feed",
    )
    rebuilding = command(_rebuild)
    rebuilding.add_argument(
        "--select", choices=rebuild.SELECTIONS, metavar="LAYER_OR_MODEL"
    )
    rebuilding.add_argument(
        "--plain",
        action="store_true",
        help="lift the selected marts' gate and correction",
    )
    command(_reprocess).add_argument("correction", choices=policy.CORRECTIONS)
    command(_check)
    command(_validate, "--as-of").add_argument("--feed", **core_feed)
    command(_freshness, "--as-of", "--feed")
    command(_publish)
    command(_dashboard)
    command(_compact)
    command(_expire, "--as-of").add_argument(
        "--days", type=int, default=maintenance.RETENTION_DAYS
    )
    command(_backfill_names).add_argument("--lists", required=True, **shared["--lists"])
    command(_retired)
    command(_sql, "--output").add_argument("statement")
    analysis = command(_analyse, "--output")
    analysis.add_argument("name", choices=audit.ANALYSES, metavar="NAME")
    analysis.add_argument(
        "--questions", help="Parquet table of lookup_id, line_id and asked_at"
    )
    command(_query, "--exports", "--output", in_warehouse=False).add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )
    return parser
