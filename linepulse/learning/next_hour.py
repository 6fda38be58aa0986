"""Logistic regression model for the probability that a line is disrupted in the next hour.

Features cover the current hour's status and the line's historical disruption rate after similar hours.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    lead,
    lit,
    log,
    timestamp_micros,
    unix_micros,
    when,
)

from linepulse.functions.clock import HOUR, utc_hour_of_day
from linepulse.functions.scores import DEFAULT_SCORING, Scoring
from linepulse.operators.frames import create_literal_df
from linepulse.sources.warehouse import Warehouse

MODEL_NAME = "next_hour_disruption"
FEATURES = ("ended_disrupted", "disrupted_share", "line_odds", "time_of_day_odds")


def build_hourly_examples(
    readings: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Build features and a `disrupted` label for the hour following each line-hour that has readings.

    The label is null if the target hour has no readings, such as a future hour. Features only use
    readings from before the target hour. Window functions run over one row per line and hour.
    """
    is_disrupted = scoring.is_disrupted(col("status_severity"))
    last_disrupted_at = F.max(when(is_disrupted, col("ingested_at")))
    hourly_df = readings.groupBy("line_id", col("ingested_hour").alias("hour")).agg(
        last_disrupted_at.eqNullSafe(F.max("ingested_at"))
        .cast("int")
        .alias("ended_disrupted"),
        (count_if(is_disrupted) / count("*")).alias("disrupted_share"),
    )
    line_window = Window.partitionBy("line_id").orderBy("hour")
    has_next_hour = lead("hour").over(line_window) == col("ingested_hour")
    return (
        hourly_df.withColumn(
            "ingested_hour", timestamp_micros(unix_micros("hour") + HOUR)
        )
        .withColumn(
            "disrupted",
            when(has_next_hour, lead("disrupted_share").over(line_window) > 0),
        )
        .withColumn(
            "line_rate", _smoothed_historical_rate(prior=lit(0.5), prior_weight=1)
        )
        .withColumn(
            "time_of_day_rate",
            _smoothed_historical_rate(
                utc_hour_of_day("hour"), prior=col("line_rate"), prior_weight=4
            ),
        )
        .withColumns(
            {
                "line_odds": _log_odds("line_rate"),
                "time_of_day_odds": _log_odds("time_of_day_rate"),
            }
        )
        .select("line_id", "ingested_hour", "disrupted", *FEATURES)
    )


def train(warehouse: Warehouse, examples: DataFrame) -> None:
    """Fit on the labelled examples and save the weights. With no labelled examples, the model predicts 0.5."""
    train_df = examples.filter(col("disrupted").isNotNull()).select(
        col("disrupted").cast("double").alias("label"),
        array_to_vector(array(*FEATURES)).alias("features"),
    )
    weights = dict.fromkeys(("intercept", *FEATURES), 0.0)
    if not train_df.isEmpty():
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(train_df)
        weights = dict(
            zip(weights, map(float, (model.intercept, *model.coefficients.toArray())))
        )
    warehouse.model(MODEL_NAME).overwrite(create_literal_df(warehouse.spark, [weights]))


def score(warehouse: Warehouse, examples: DataFrame) -> DataFrame:
    """Add the saved model's disruption `probability` and drop the feature columns."""
    weights = warehouse.model(MODEL_NAME).read().first()
    log_odds = sum(
        (col(feature) * weights[feature] for feature in FEATURES),
        lit(weights.intercept),
    )
    return examples.withColumn("probability", 1 / (1 + exp(-log_odds))).drop(*FEATURES)


def _smoothed_historical_rate(
    *extra_keys: Column, prior: Column, prior_weight: int
) -> Column:
    """Return the line's disruption rate after past hours with the same end state and keys, smoothed towards `prior`."""
    window = Window.partitionBy("line_id", "ended_disrupted", *extra_keys).orderBy(
        "hour"
    )
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    disrupted_count = count_if("disrupted").over(preceding)
    labelled_count = count("disrupted").over(preceding)
    return (disrupted_count + prior * prior_weight) / (labelled_count + prior_weight)


def _log_odds(rate_col: str) -> Column:
    return log(col(rate_col) / (1 - col(rate_col)))
