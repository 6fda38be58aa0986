"""End-to-end feed pipeline: load polls, validate, refresh marts and run data quality checks on staging."""

import logging
from collections import Counter
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from linepulse import schemas
from linepulse.feeds.feed import Feed
from linepulse.models.marts import Mart
from linepulse.operators.frames import (
    figures,
    create_literal_df,
    union_all,
    union_with_label,
)
from linepulse.plans.history import load_polls, open_history
from linepulse.plans.incremental import (
    AdmissionRule,
    require_history_coverage,
    refresh_mart,
)
from linepulse.quality.checks import ChecksFailed, failed_checks
from linepulse.quality.standing import IncrementalChecks
from linepulse.quality.validators import GRACE_PERIOD
from linepulse.session import map_concurrently, run_concurrently
from linepulse.sources.landing import LandingFolder
from linepulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedRun:
    """Summary of a feed run. Per-poll outcomes are recorded in the feed's ledger.

    Poll and inserted row counts cover this run only. History rows and check failures cover the full history.
    """

    feed: str
    run_number: int
    valid_polls: int
    invalid_polls: int
    rejected_polls: int
    rows_inserted: int
    history_rows: int
    check_failures: int
    failed_checks: list[str]
    history_valid: bool

    @property
    def outcome(self) -> str:
        failure_conditions = {
            "no_polls": not (
                self.valid_polls or self.invalid_polls or self.rejected_polls
            ),
            "ingest_failed": self.rejected_polls,
            "validation_failed": self.invalid_polls or not self.history_valid,
            "checks_failed": self.check_failures,
        }
        return next(
            (status for status, applies in failure_conditions.items() if applies),
            "success",
        )


def require_success(runs: Iterable[FeedRun]) -> None:
    """Raise `ChecksFailed` if any run failed, listing each failed feed and its outcome."""
    if failures := [
        f"{run.feed}: {run.outcome}" for run in runs if run.outcome != "success"
    ]:
        raise ChecksFailed("; ".join(failures))


def run_feeds(
    warehouse: Warehouse, feeds: Iterable[Feed], landing_zone: str
) -> list[FeedRun]:
    """Run feeds concurrently, each on the new files in its `landing_zone` folder.

    An exception in one feed does not stop the others; all errors are raised as an `ExceptionGroup` at the end.
    """

    def try_run_feed(feed: Feed) -> FeedRun | Exception:
        try:
            processed_files = warehouse.state(
                f"{feed.name}_landed_files", "landed_date"
            )
            return _run(
                warehouse,
                feed,
                LandingFolder(
                    f"{landing_zone}/{feed.name}", processed_files
                ).new_responses(),
            )
        except Exception as exc:
            exc.add_note(f"in the {feed.name} feed")
            return exc

    runs = map_concurrently(warehouse.spark, try_run_feed, feeds)
    if failures := [run for run in runs if isinstance(run, Exception)]:
        raise ExceptionGroup(f"{len(failures)} of {len(runs)} feeds failed", failures)
    return runs


def run_feed(warehouse: Warehouse, feed: Feed, responses_df: DataFrame) -> FeedRun:
    """Run the feed's pipeline on `responses_df`. A failed outcome is recorded and returned without a rollback."""
    return _run(warehouse, feed, [responses_df])


def update_models(
    warehouse: Warehouse, feed: Feed, admission: AdmissionRule | None = None
) -> bool:
    """Refresh the feed's marts and return whether its history passed validation.

    If validation fails, the marts are left unchanged. Unless overridden by `admission`, marts cover the
    full history for feeds with history checks, and history up to the latest valid poll for other feeds.
    """
    history_valid = not feed.history_checks or _validate_history(warehouse, feed)
    admission = admission or (
        AdmissionRule.ALL_ROWS
        if feed.history_checks
        else AdmissionRule.UP_TO_LATEST_VALID_POLL
    )
    if history_valid:
        map_concurrently(
            warehouse.spark,
            lambda mart: refresh_mart(warehouse, mart, admission),
            feed.marts,
        )
    return history_valid


def read_mart(warehouse: Warehouse, mart: Mart) -> DataFrame:
    """Read the stored mart, or return an empty DataFrame if validation has never allowed it to be built."""
    table = warehouse.mart(mart.name)
    return (
        table.read() if table.exists else mart.build(warehouse.raw(mart.feed).read([]))
    )


def read_ledger(warehouse: Warehouse, feeds: Iterable[Feed]) -> DataFrame:
    """Return the outcome of every poll for `feeds`."""
    return union_with_label(
        {feed.name: warehouse.ledger(feed.name).read() for feed in feeds}, "feed"
    )


def read_runs(warehouse: Warehouse, feeds: Iterable[Feed]) -> DataFrame:
    """Return the run history for `feeds`."""
    return union_all(warehouse.runs(feed.name).read() for feed in feeds)


def overdue_feeds(
    warehouse: Warehouse, feeds: Iterable[Feed], as_of: datetime
) -> list[str]:
    """Return the feeds with no accepted poll within their polling interval plus grace period, ending at `as_of`.

    Uses the ledger because raw history cannot distinguish a feed returning no rows from one that has stopped.
    """

    def is_overdue(feed: Feed) -> bool:
        ledger = warehouse.ledger(feed.name)
        until = as_of.astimezone(UTC)
        since = until - timedelta(minutes=feed.every_minutes, microseconds=GRACE_PERIOD)
        is_on_time = col("polled_at").between(since, until) & (
            col("outcome") != "rejected"
        )
        return (
            not ledger.exists
            or ledger.read(ledger.dates_from(since.date())).filter(is_on_time).isEmpty()
        )

    return [feed.name for feed in feeds if is_overdue(feed)]


def _run(warehouse: Warehouse, feed: Feed, batches: Iterable[DataFrame]) -> FeedRun:
    for mart in feed.marts:
        require_history_coverage(warehouse, mart)
    open_history(warehouse, feed)
    counts = sum(
        (load_polls(warehouse, feed, responses_df) for responses_df in batches),
        Counter(),
    )
    if not warehouse.ledger(feed.name).exists:
        # No files have landed yet, so load an empty batch to create the ledger.
        load_polls(
            warehouse,
            feed,
            warehouse.spark.createDataFrame([], schemas.RESPONSE).limit(0),
        )
    history_valid, check_summary = run_concurrently(
        warehouse.spark,
        partial(update_models, warehouse, feed),
        partial(_check_staging, warehouse, feed),
    )
    runs_table = warehouse.runs(feed.name)
    poll_counts = (counts[outcome] for outcome in ("valid", "invalid", "rejected"))
    run = FeedRun(
        feed.name,
        runs_table.version + 1,
        *poll_counts,
        counts["rows"],
        *check_summary,
        history_valid,
    )
    record = asdict(run) | {
        "failed_checks": "; ".join(run.failed_checks),
        "outcome": run.outcome,
    }
    log.log(logging.INFO if run.outcome == "success" else logging.WARNING, "%s", record)
    # Overwrite the whole table to avoid creating one small file per run.
    existing_dfs = [runs_table.read()] if runs_table.exists else []
    runs_table.overwrite(
        union_all(
            [*existing_dfs, create_literal_df(warehouse.spark, [record])]
        ).coalesce(1)
    )
    return run


def _validate_history(warehouse: Warehouse, feed: Feed) -> bool:
    """Check that history has at least one dated row and that all rows pass the checks, and record the result.

    Only rows added since the last successful validation are read.
    """
    raw = warehouse.raw(feed.name)
    report_table = warehouse.report(f"{feed.name}_validation")
    unvalidated_df = raw.read_added(report_table.marks.get("passed_version", 0))
    checks = {
        name: f"count_if(({predicate}) IS NOT TRUE) = 0"
        for name, predicate in feed.history_checks.items()
    }
    results = figures(
        unvalidated_df, ever_loaded=lit(any(raw.dates())), **checks
    ).asDict()
    is_valid = all(results.values())
    record = {"history_version": raw.version, **results, "valid": is_valid}
    report_table.append(
        create_literal_df(warehouse.spark, [record]),
        {"passed_version": raw.version} if is_valid else None,
    )
    if not is_valid:
        log.warning(
            "%s: history failed validation, so its marts were not rebuilt: %s",
            feed.name,
            results,
        )
    return is_valid


def _check_staging(warehouse: Warehouse, feed: Feed) -> tuple[int, int, list[str]]:
    """Check all staging data and record the results. Return the row count, failure count and failed checks."""
    checks = IncrementalChecks(warehouse, feed)
    report_table = warehouse.report(f"{feed.name}_checks")
    checks.update()
    results = [
        row.asDict() | {"history_version": checks.raw.version}
        for row in checks.report().collect()
    ]
    report_df = create_literal_df(warehouse.spark, results)
    if report_table.marks.get("checked_version") != checks.raw.version:
        report_table.append(
            report_df.coalesce(1), {"checked_version": checks.raw.version}
        )
    return (
        checks.history_rows(),
        sum(result["failures"] for result in results),
        failed_checks(report_df),
    )
