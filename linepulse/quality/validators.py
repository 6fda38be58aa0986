"""Point-in-time validators for each feed's raw history.

With `as_of`, a validator returns one row for that timestamp. Without it, the validator is replayed over the
full history and returns one row per scheduled run (five minutes after a poll was due) on every date with data.
"""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from linepulse.functions.clock import DAY, MINUTE, bucket_index
from linepulse.functions.scores import out_of_range_sql
from linepulse.operators.frames import alias_expressions, union_all
from linepulse.session import checkpoint

MIN_LINES = 8
GRACE_PERIOD = 5 * MINUTE


def validate_line_status(raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Check that recent rows exist, with no null line ids or out-of-range severities."""
    measures = {
        "null_ids": "count_if(line_id IS NULL)",
        "out_of_range": f"count_if({out_of_range_sql()})",
    }
    return _evaluate_checks(
        _aggregate_recent_rows(
            raw, as_of, every=15 * MINUTE, window=GRACE_PERIOD, measures=measures
        ),
        shown=["row_count"],
        recent_rows_exist="row_count > 0",
        no_null_line_ids="null_ids = 0",
        severity_in_range="out_of_range = 0",
    )


def validate_line_arrivals(
    raw: DataFrame, as_of: datetime | None = None, min_lines: int = MIN_LINES
) -> DataFrame:
    """Check that recent rows exist, have no negative wait times and cover at least `min_lines` lines."""
    measures = {
        "negative_waits": "count_if(time_to_station < 0)",
        "distinct_lines": "count(DISTINCT line_id)",
    }
    return _evaluate_checks(
        _aggregate_recent_rows(
            raw, as_of, every=15 * MINUTE, window=GRACE_PERIOD, measures=measures
        ),
        shown=["row_count", "distinct_lines"],
        recent_rows_exist="row_count > 0",
        no_negative_wait_times="negative_waits = 0",
        sufficient_line_coverage=f"distinct_lines >= {min_lines}",
    )


def validate_station_disruptions(
    raw: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Check that data has been loaded and no row so far has a null station id. Having no recent rows is normal."""

    def has_rows_as_of(df: DataFrame) -> Column:
        return (df.agg(F.min("ingested_at")).scalar() <= col("as_of")).eqNullSafe(True)

    return _evaluate_checks(
        _aggregate_recent_rows(
            raw,
            as_of,
            every=30 * MINUTE,
            window=30 * MINUTE + GRACE_PERIOD,
            measures={},
        ),
        shown=["row_count"],
        ever_loaded=has_rows_as_of(raw),
        no_null_station_ids=~has_rows_as_of(raw.filter("station_id IS NULL")),
    )


VALIDATORS = {
    "line_status": validate_line_status,
    "line_arrivals": validate_line_arrivals,
    "station_disruptions": validate_station_disruptions,
}


def _evaluate_checks(
    run_metrics: DataFrame, shown: list[str], **checks: Column | str
) -> DataFrame:
    return run_metrics.select("as_of", *shown, *alias_expressions(checks)).withColumn(
        "valid", expr(" AND ".join(checks))
    )


def _aggregate_recent_rows(
    raw: DataFrame,
    as_of: datetime | None,
    every: int,
    window: int,
    measures: Mapping[str, str],
) -> DataFrame:
    """Compute `row_count` and `measures` over the rows ingested in each run's lookback `window`, bounds inclusive."""
    measures = {"row_count": "count(*)", **measures}
    if as_of:
        window_end = as_of.astimezone(UTC)
        recent_rows = _filter_ingested_between(
            raw, window_end - timedelta(microseconds=window), window_end
        )
        return recent_rows.agg(
            lit(window_end).alias("as_of"), *alias_expressions(measures)
        )

    # Explode each row into the runs whose window contains it, avoiding a range join with the schedule.
    ingested_micros = unix_micros("ingested_at")
    next_run = ingested_micros + pmod(GRACE_PERIOD - ingested_micros, lit(every))
    matching_runs = when(
        next_run <= ingested_micros + window,
        sequence(next_run, ingested_micros + window, lit(every)),
    )
    run_metrics = checkpoint(
        raw.filter("ingested_at IS NOT NULL")
        .withColumn("run", explode_outer(matching_runs))
        .groupBy(bucket_index("ingested_at", DAY).alias("day"), "run")
        .agg(*alias_expressions(measures))
    )
    day_start = col("day") * DAY
    daily_runs = explode(
        sequence(day_start + GRACE_PERIOD, day_start + DAY, lit(every))
    ).alias("run")
    schedule = (
        run_metrics.select("day").distinct().select(daily_runs, lit(True).alias("due"))
    )
    return (
        union_all([run_metrics, schedule])
        .groupBy(timestamp_micros("run").alias("as_of"))
        .agg(
            bool_or("due").alias("due"),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in measures),
        )
        .filter("due")
    )


def _filter_ingested_between(
    raw: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    if "ingested_date" in raw.columns:
        # Filter on the date column to enable partition pruning on stored history.
        raw = raw.filter(col("ingested_date").between(start.date(), end.date()))
    return raw.filter(col("ingested_at").between(start, end))
