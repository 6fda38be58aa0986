"""Model queries over a folder of exported tables: train on earlier dates, save the model and score the latest dates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, isnull, lit

from linepulse.analysis.arrivals import ARRIVAL_KEY, prediction_slip
from linepulse.functions.clock import utc_date
from linepulse.learning import next_hour, profiles, reasons, slip
from linepulse.models.inputs import read_predictions, read_readings
from linepulse.models.queries import stg_station_disruptions
from linepulse.operators.frames import figures
from linepulse.session import checkpoint
from linepulse.sources.exports import read_export
from linepulse.sources.warehouse import Warehouse


def next_hour_disruption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted disruption probability and actual outcome for each line-hour of the last three dates."""
    warehouse = Warehouse.scratch(spark)
    examples = checkpoint(
        next_hour.build_hourly_examples(read_readings(spark, data_dir))
    )
    # Subtract an hour because the last example is for the hour after the last reading.
    max_date = _latest_date(examples, "ingested_hour - INTERVAL 1 HOUR")
    is_holdout = _within_days("ingested_hour", 3, max_date)
    next_hour.train(warehouse, examples.filter(~is_holdout))
    return next_hour.score(
        warehouse, examples.filter(is_holdout & col("disrupted").isNotNull())
    )


def arrival_slip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual slip for each arrival estimate on the last date."""
    warehouse = Warehouse.scratch(spark)
    slips = checkpoint(prediction_slip(read_predictions(spark, data_dir)))
    max_date = _latest_date(slips, "predicted_at")
    examples = slip.with_factors(slips, read_readings(spark, data_dir))
    # Exclude estimates revised on the last date, which would leak holdout data into training.
    slip.train(warehouse, examples.filter(~_within_days("revised_at", 1, max_date)))
    scored_df = slip.score(
        warehouse, examples.filter(_within_days("predicted_at", 1, max_date))
    )
    return scored_df.select(
        *ARRIVAL_KEY, "predicted_at", "slip_seconds", "predicted_slip_seconds"
    )


def reason_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cause category of each reason that is unlabelled, undated or from the last three dates."""
    warehouse = Warehouse.scratch(spark)
    raw_status = read_export(spark, data_dir, "line_status")
    reasons_df = reasons.labelled_reasons(raw_status)
    is_before_holdout = _within_days(
        "ingested_at", 3, _latest_date(raw_status, "ingested_at")
    ).eqNullSafe(False)
    reasons.train(warehouse, reasons_df.filter(is_before_holdout))
    scored_df = reasons.score(
        warehouse, reasons_df.filter(~is_before_holdout | isnull("actual_category"))
    )
    return scored_df.select("id", "actual_category", "predicted_category", "confidence")


def line_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lines into four clusters by their hour-of-day disruption profiles."""
    return profiles.cluster_profiles(
        profiles.disruption_profiles(read_readings(spark, data_dir))
    )


def _latest_date(df: DataFrame, timestamp_expr: str) -> date | None:
    return figures(df, day=F.max(utc_date(timestamp_expr))).day


def _within_days(timestamp_expr: str, days: int, max_date: date | None) -> Column:
    return date_diff(lit(max_date), utc_date(timestamp_expr)) < days
