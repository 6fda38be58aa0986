"""Line state tables, updated incrementally from readings that may arrive out of order.

All merges are idempotent, so these tables need no bookmark.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, isnull, lit, struct, when

from linepulse.functions.clock import utc_date
from linepulse.functions.scores import DEFAULT_SCORING, Scoring
from linepulse.models.totals import Totals
from linepulse.operators import timeline
from linepulse.operators.frames import top_row_per_key, union_all
from linepulse.plans.incremental import merge_rows
from linepulse.sources.table import Table
from linepulse.sources.warehouse import Warehouse

CURRENT_STATUS = "current_line_status"
PERIODS = "line_status_periods"
ALERTS = "line_status_alerts"

# Maximum severity per line and timestamp, and the table version in which that row first appeared.
_STATES = Totals(
    "line_states",
    keys=("line_id", "ingested_at", "ingested_date"),
    measures={"status_severity": F.max, "known_since": F.min},
    date_column="ingested_date",
)

# Maps the columns of `timeline.runs` to their names in the periods table.
_PERIOD_COLUMNS = {
    "first_at": "valid_from",
    "next_at": "valid_to",
    "value": "status_severity",
    "instants": "polls",
    "previous": "previous_severity",
}


def upsert_current_status(warehouse: Warehouse, readings_df: DataFrame) -> None:
    """Upsert the latest reading for each line, breaking ties by highest severity, then lowest reading id."""

    def get_latest_readings(df: DataFrame) -> DataFrame:
        sort_keys = [
            col("ingested_at"),
            col("status_severity"),
            bitwise_not("reading_id"),
        ]
        return top_row_per_key(
            df, ["line_id"], sort_keys, first_seen=F.min("first_seen")
        )

    updates_df = readings_df.selectExpr(
        "line_id",
        "id AS reading_id",
        "status_severity",
        "status_description",
        "disruption_reason",
        "ingested_at",
        "ingested_at AS first_seen",
    )
    merge_rows(warehouse.mart(CURRENT_STATUS), updates_df, get_latest_readings)


def read_current_status(warehouse: Warehouse) -> DataFrame:
    return warehouse.mart(CURRENT_STATUS).read()


def merge_periods(warehouse: Warehouse, readings_df: DataFrame) -> None:
    """Merge readings into each line's periods of constant severity (SCD Type 2).

    Periods are partitioned by end date. Only those still open at the start of the readings'
    earliest date are reprocessed, which may extend, split or close them.
    """
    states = _states(warehouse)
    periods = _periods(warehouse)
    merge_rows(
        states,
        readings_df.withColumn("known_since", lit(states.version + 1)),
        _STATES.combine,
    )
    cutoff_date = _earliest_changed_date(states, periods)
    recent_states_df = states.read(states.dates_from(cutoff_date))
    partial_runs = [
        timeline.hourly_runs(
            recent_states_df,
            ["line_id"],
            "ingested_at",
            col("status_severity"),
            "status_severity",
        )
    ]
    affected_dates = periods.dates_from(cutoff_date) | {None}
    if periods.exists:
        processed_states_df = recent_states_df.filter(
            col("known_since") <= periods.marks["states_version"]
        )
        partial_runs.append(
            _truncate_periods(
                periods.read(affected_dates), processed_states_df, cutoff_date
            )
        )
    merged_df = timeline.merge_runs(union_all(partial_runs), ["line_id"]).select(
        "line_id", *_PERIOD_COLUMNS
    )
    periods_df = merged_df.withColumnsRenamed(_PERIOD_COLUMNS).withColumn(
        "ended_on", utc_date("valid_to")
    )
    periods.replace(affected_dates, periods_df, {"states_version": states.version})


def read_periods(warehouse: Warehouse) -> DataFrame:
    periods_df = _periods(warehouse).read().withColumn("is_current", isnull("ended_on"))
    return periods_df.drop("previous_severity", "ended_on")


def merge_alerts(
    warehouse: Warehouse, readings_df: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> None:
    """Merge readings into the periods and recompute alerts from the readings' earliest date onward.

    An alert marks the start of a period in which severity crosses the disruption threshold in either
    direction. A late-arriving reading can therefore add, move or remove an alert.
    """
    merge_periods(warehouse, readings_df)
    states = _states(warehouse)
    periods = _periods(warehouse)
    alerts = _alerts(warehouse)
    cutoff_date = _earliest_changed_date(states, alerts)
    is_disrupted = scoring.is_disrupted(col("status_severity"))
    was_disrupted = scoring.is_disrupted(col("previous_severity")).eqNullSafe(True)
    transitions_df = (
        periods.read(periods.dates_from(cutoff_date) | {None})
        .filter(is_disrupted != was_disrupted)
        .select(
            "line_id",
            col("valid_from").alias("changed_at"),
            when(is_disrupted, "disrupted").otherwise("recovered").alias("alert"),
            "status_severity",
            "previous_severity",
            utc_date("valid_from").alias("changed_on"),
        )
    )
    alerts_df = transitions_df.filter(col("changed_on") >= cutoff_date)
    alerts.replace(
        alerts.dates_from(cutoff_date), alerts_df, {"states_version": states.version}
    )


def read_alerts(warehouse: Warehouse) -> DataFrame:
    return _alerts(warehouse).read().drop("changed_on")


def _states(warehouse: Warehouse) -> Table:
    return warehouse.state(_STATES.name, _STATES.date_column)


def _periods(warehouse: Warehouse) -> Table:
    return warehouse.mart(PERIODS, "ended_on")


def _alerts(warehouse: Warehouse) -> Table:
    return warehouse.mart(ALERTS, "changed_on")


def _earliest_changed_date(states: Table, downstream_table: Table) -> date:
    return min(
        states.dates_changed_since(downstream_table.marks.get("states_version", 0)),
        default=date.max,
    )


def _truncate_periods(
    affected_periods_df: DataFrame, processed_states_df: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return each line's period that was open at the start of `cutoff_date`, as a run truncated at that point.

    A line's affected periods cover exactly that run's polls plus the later states in `processed_states_df`.
    """
    run_before_cutoff = when(
        utc_date("valid_from") < cutoff_date,
        struct("valid_from", "status_severity", "previous_severity"),
    )
    periods_df = affected_periods_df.select(
        "line_id", "polls", run_before_cutoff.alias("run")
    )
    return (
        union_all(
            [periods_df, processed_states_df.selectExpr("line_id", "-1 AS polls")]
        )
        .groupBy("line_id")
        .agg(F.max("run").alias("run"), F.sum("polls").alias("polls"))
        .filter(col("run").isNotNull())
        .select("line_id", "polls", "run.*")
        .withColumnsRenamed(
            {
                period_column: run_column
                for run_column, period_column in _PERIOD_COLUMNS.items()
            }
        )
    )
