"""Checks, validators and audits over a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linepulse.models import staging
from linepulse.models.layers import STAGING_SOURCES, define_models, define_views
from linepulse.quality import audits, checks, validators
from linepulse.quality.declared import DECLARED_CHECKS
from linepulse.sources.exports import read_export, read_histories


def declared_checks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failure count of every declared check. Pass the result to `checks.require_passing` to enforce it."""
    return checks.check_report(
        define_models(read_histories(spark, data_dir)), DECLARED_CHECKS, STAGING_SOURCES
    )


def check_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and staged rows that fail not-null or range checks, so that they can be traced."""
    views = define_views(read_histories(spark, data_dir))
    renamed_views = {
        model: df.withColumnRenamed("_loaded_at", "ingested_at")
        for model, df in views.items()
    }
    violations = checks.failing_rows(
        renamed_views, DECLARED_CHECKS, "id", "ingested_at"
    )
    return violations.select(
        *checks.CHECK_KEY, "id", "ingested_at", col("bad_value").cast("int")
    )


def check_failing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail uniqueness or accepted-values checks, with their row counts."""
    return checks.failing_values(
        define_models(read_histories(spark, data_dir)), DECLARED_CHECKS, STAGING_SOURCES
    )


def validate_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the line status validator for every scheduled run."""
    return validators.validate_line_status(read_export(spark, data_dir, "line_status"))


def validate_line_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the line arrivals validator for every scheduled run."""
    return validators.validate_line_arrivals(
        read_export(spark, data_dir, "line_arrivals")
    )


def validate_station_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the station disruptions validator for every scheduled run."""
    return validators.validate_station_disruptions(
        read_export(spark, data_dir, "station_disruptions")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw, staged and mart row counts per feed and date, with dropped rows counted by reason."""
    return audits.reconcile_layers(read_histories(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the status feed for each line, including ongoing gaps."""
    return audits.feed_gaps(
        staging.dated_readings(read_export(spark, data_dir, "line_status"))
    )


def severity_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the labels of each severity code and flag those scored as both disrupted and not disrupted."""
    return audits.severity_labels(
        staging.line_status(read_export(spark, data_dir, "line_status"))
    )


def station_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose stored names are corrupt, inconsistent or different from the reference table."""
    raw_disruptions = read_export(spark, data_dir, "station_disruptions")
    return audits.suspect_station_names(
        raw_disruptions, read_export(spark, data_dir, "station_names")
    )


def remove_replayed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate arrivals reinserted by replayed polls, keeping the first inserted row."""
    return audits.collapse_copies(read_export(spark, data_dir, "line_arrivals"))
