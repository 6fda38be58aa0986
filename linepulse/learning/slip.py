"""Additive model of median effects that predicts how far an arrival estimate will slip by the next poll.

Factors are fitted in sequence, each on the residuals of the previous ones. Medians minimise absolute
error and are robust to outliers, such as a prediction that is a full hour off. Effects are stored as
table rows rather than as a coefficient vector, so every line can have its own.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    percentile_approx,
    rint,
    when,
)

from linepulse.analysis.arrivals import with_severity_as_of
from linepulse.functions.clock import seconds_between, utc_hour_of_day
from linepulse.functions.scores import DEFAULT_SCORING, Scoring
from linepulse.operators.frames import union_with_label
from linepulse.operators.joins import lookup_join
from linepulse.session import checkpoint
from linepulse.sources.warehouse import Warehouse

MODEL_NAME = "arrival_slip"
FACTORS = ("status_level", "line_level", "outlook_level")

# An effect with n observations is scaled by n / (n + _SHRINKAGE), so that rare levels stay near zero.
_SHRINKAGE = 5


def with_factors(
    arrivals: DataFrame, readings: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Add point-in-time factor columns to arrivals that have `predicted_at` and `expected_arrival`.

    The factors are the severity as of `predicted_at`; the line crossed with its disruption status; and
    the hour of day, with a separate level for vehicles more than an hour away.
    """
    join_keys = ["line_id", "predicted_at"]
    severity_df = checkpoint(
        with_severity_as_of(
            arrivals.select(*join_keys).distinct(), readings, "predicted_at"
        )
    )
    severity = col("status_severity")
    is_long_horizon = seconds_between("predicted_at", "expected_arrival") > 3600
    levels = [
        concat_ws("/", severity),
        concat_ws("/", scoring.is_disrupted(severity).eqNullSafe(True), "line_id"),
        when(is_long_horizon, "far off").otherwise(
            utc_hour_of_day("predicted_at").cast("string")
        ),
    ]
    joined_df = lookup_join(arrivals, severity_df, join_keys, spread_by="vehicle_id")
    return joined_df.select(
        *arrivals.columns, *(level.alias(name) for name, level in zip(FACTORS, levels))
    )


def train(warehouse: Warehouse, examples: DataFrame) -> None:
    """Fit each factor's effects on examples labelled with `slip_seconds`, and save them."""
    scored_df = examples.withColumn("predicted_slip_seconds", lit(0.0))
    effects_by_factor = {}
    residual = rint(col("slip_seconds") - col("predicted_slip_seconds"))
    # Use an approximate median to keep memory bounded regardless of the spread of the residuals.
    median = percentile_approx(residual, 0.5)
    effect = (median * count("*") / (count("*") + _SHRINKAGE)).alias("effect")
    for factor in FACTORS:
        effects_by_factor[factor] = checkpoint(
            scored_df.groupBy(col(factor).alias("level")).agg(effect)
        )
        scored_df = _add_effect(scored_df, factor, effects_by_factor[factor])
    warehouse.model(MODEL_NAME).overwrite(union_with_label(effects_by_factor, "factor"))


def score(warehouse: Warehouse, examples: DataFrame) -> DataFrame:
    """Add the saved model's `predicted_slip_seconds` and drop the factor columns. Unseen levels contribute zero."""
    effects = warehouse.model(MODEL_NAME).read()
    scored_df = examples.withColumn("predicted_slip_seconds", lit(0.0))
    for factor in FACTORS:
        scored_df = _add_effect(
            scored_df, factor, effects.filter(col("factor") == factor)
        )
    return scored_df.drop(*FACTORS)


def _add_effect(examples: DataFrame, factor: str, effects: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        examples,
        effects.select(col("level").alias(factor), "effect"),
        [factor],
        "predicted_at",
    )
    prediction = col("predicted_slip_seconds") + coalesce("effect", lit(0.0))
    return joined_df.withColumn("predicted_slip_seconds", prediction).select(
        *examples.columns
    )
