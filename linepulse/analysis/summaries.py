"""Compact summaries of the largest tables: quantiles, distinct counts and the most frequent texts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    trim,
    when,
    xxhash64,
)

from linepulse.functions.clock import utc_date, utc_hour_of_day
from linepulse.session import checkpoint

QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500

# Log2 of the HyperLogLog bucket count: 8 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def wait_quantiles(
    predictions: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate predicted wait time quantiles per line and UTC hour of day; a null hour means all hours."""
    estimates = percentile_approx(
        "time_to_station_seconds", list(QUANTILES.values()), accuracy
    )
    return (
        predictions.withColumn("hour_of_day", utc_hour_of_day("ingested_at"))
        .groupingSets(
            [["line_id", "hour_of_day"], ["line_id"]], "line_id", "hour_of_day"
        )
        .agg(
            count("*").alias("predictions"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def daily_coverage_sketches(predictions: DataFrame) -> DataFrame:
    """Compute daily prediction counts and mergeable HyperLogLog sketches of stations and vehicles."""
    # Vehicle ids are reused across lines. Hashing also ensures the empty station id counts as a distinct value.
    vehicle_hash = when(col("vehicle_id") != "", xxhash64("line_id", "vehicle_id"))
    return predictions.groupBy(utc_date("ingested_at").alias("service_date")).agg(
        count("*").alias("predictions"),
        hll_sketch_agg(xxhash64("station_id"), HLL_LG_CONFIG_K).alias("stations"),
        hll_sketch_agg(vehicle_hash, HLL_LG_CONFIG_K).alias("vehicles"),
    )


def coverage_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct stations and vehicles over an inclusive date range by merging the daily sketches."""
    in_range = sketches.filter(col("service_date").between(start_date, end_date))
    return in_range.agg(
        *(
            _estimate_distinct(col(name)).alias(name)
            for name in ("stations", "vehicles")
        )
    )


def trailing_coverage(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct stations and vehicles per date and over a rolling window of `days` days ending on it."""

    def current_day_value(column: str) -> Column:
        return when(col("age") == 0, col(column))

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("service_date", "age").alias("service_date"))
        .agg(
            F.sum(current_day_value("predictions")).alias("predictions"),
            *(
                _estimate_distinct(current_day_value(name)).alias(name)
                for name in ("stations", "vehicles")
            ),
            *(
                _estimate_distinct(col(name)).alias(f"{name}_{days}d")
                for name in ("stations", "vehicles")
            ),
        )
        .filter(col("predictions").isNotNull())
    )


def advisory_counts(staged_disruptions: DataFrame) -> DataFrame:
    """Count notices for each distinct non-empty advisory text."""
    texts = staged_disruptions.select(trim("description").alias("advisory")).filter(
        "advisory <> ''"
    )
    return texts.groupBy("advisory").agg(count("*").alias("notices"))


def frequent_advisories(
    staged_disruptions: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Return advisories that account for at least 1 / `support_denominator` of non-empty notices.

    Every poll repeats the same texts, so partial aggregation keeps the shuffle small enough for exact counts.
    """
    counts = checkpoint(advisory_counts(staged_disruptions))
    with_total = counts.withColumn(
        "total_notices", counts.agg(F.sum("notices")).scalar()
    )
    return with_total.filter(
        col("notices") * support_denominator >= col("total_notices")
    )


def _estimate_distinct(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))
