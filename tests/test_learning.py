"""Tests for the ML models: accuracy on held-out dates, data leakage, and behaviour with minimal training data."""

from datetime import timedelta
from itertools import product
from math import dist
from statistics import fmean, median

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from linepulse.analysis.arrivals import ARRIVAL_KEY, prediction_slip
from linepulse.learning import next_hour, profiles, queries, reasons, slip
from linepulse.models import staging
from linepulse.models.inputs import read_predictions, read_readings
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    notice,
    prediction,
    reading,
    collect_rows,
    run_reference_sql,
    write_exports,
)


def generate_texts():
    """Return 12 texts that share 5,832 synthetic words, making each more frequent than any other word."""
    words = " ".join(map("".join, product("bcdfghjklmnpqrstvz", repeat=3)))
    return [f"{words} {i}" for i in range(12)]


def mean_profile(vectors):
    return [fmean(values) for values in zip(*vectors)]


def test_next_hour_forecasts_beat_the_base_rate(spark, typical):
    outcomes = collect_rows(run_reference_sql("hourly_outcomes", typical))
    base_rate = fmean(disrupted for *_, disrupted, held_out in outcomes if not held_out)
    results = collect_rows(queries.next_hour_disruption_model(spark, typical))
    assert [row[:3] for row in results] == [row[:3] for row in outcomes if row[3]]
    brier_score = fmean(
        (probability - disrupted) ** 2 for *_, disrupted, probability in results
    )
    assert brier_score <= 0.75 * fmean(
        (base_rate - disrupted) ** 2 for *_, disrupted, _ in results
    )


def test_slip_forecasts_beat_the_median_baseline(spark, typical):
    slips = collect_rows(
        run_reference_sql("prediction_slip", typical),
        *ARRIVAL_KEY,
        "predicted_at",
        "slip_seconds",
        "revised_at",
    )
    last_date = max(row[4] for row in slips).date()
    median_slip = median(
        seconds for *_, seconds, revised_at in slips if revised_at.date() < last_date
    )
    results = collect_rows(queries.arrival_slip_model(spark, typical))
    assert [row[:6] for row in results] == [
        row[:6] for row in slips if row[4].date() == last_date
    ]
    mae = fmean(abs(predicted - seconds) for *_, seconds, predicted in results)
    assert mae <= 0.95 * fmean(abs(median_slip - seconds) for *_, seconds, _ in results)


def test_reason_classifier_meets_holdout_accuracy_threshold(spark, typical):
    results = collect_rows(queries.reason_category_model(spark, typical))
    assert [row[:2] for row in results] == collect_rows(
        run_reference_sql("reasons_to_predict", typical)
    )
    assert all(
        predicted and 0 <= confidence <= 1 for *_, predicted, confidence in results
    )
    assert (
        fmean(actual == predicted for _, actual, predicted, _ in results if actual)
        >= 0.75
    )


def test_line_clusters_explain_at_least_half_of_profile_variance(spark, typical):
    clustered = queries.line_profile_clusters(spark, typical).toArrow()
    assert_same_rows(
        clustered.select(["line_id", "profile"]),
        run_reference_sql("disruption_profiles", typical),
    )
    results = collect_rows(clustered, "profile", "cluster_id", "distance")
    centroids = [
        mean_profile(profile for profile, label, _ in results if label == cluster)
        for cluster in range(4)
    ]
    for profile, cluster, distance in results:
        assert distance == pytest.approx(dist(profile, centroids[cluster]))
        assert distance == pytest.approx(
            min(dist(profile, centroid) for centroid in centroids)
        )
    mean = mean_profile(profile for profile, *_ in results)
    assert (
        sum(distance**2 for *_, distance in results)
        <= sum(dist(profile, mean) ** 2 for profile, *_ in results) / 2
    )


def test_hourly_features_do_not_leak_current_or_future_readings(spark, awkward):
    readings_df = read_readings(spark, awkward)
    hour = at("2025-03-30T01:00")

    def build_features(df):
        return (
            next_hour.build_hourly_examples(df)
            .filter(col("ingested_hour") <= hour)
            .drop("disrupted")
        )

    assert_same_rows(
        build_features(readings_df.filter(col("ingested_at") < hour)),
        build_features(readings_df),
    )


def test_slip_features_do_not_leak_future_readings(spark, awkward):
    readings_df = read_readings(spark, awkward)
    cutoff = at("2025-03-29T23:30")
    slips_df = (
        prediction_slip(read_predictions(spark, awkward))
        .filter(col("predicted_at") <= cutoff)
        .drop("revised_at")
    )
    past_readings_df = readings_df.filter(col("ingested_at") <= cutoff)
    assert_same_rows(
        slip.with_factors(slips_df, past_readings_df),
        slip.with_factors(slips_df, readings_df),
    )


def test_models_return_default_predictions_without_training_data(spark, tmp_path):
    trip_fields = {"vehicle_id": "v", "destination_id": "B"}
    data_dir = write_exports(
        tmp_path,
        line_status=[
            reading("08:00", 9, reason="Ice", disruption_category="Weather"),
            reading("09:00", 9),
        ],
        line_arrivals=[
            prediction(ts, 60, expected_arrival=at(ts), **trip_fields)
            for ts in ("08:00", "08:15")
        ],
    )
    assert collect_rows(
        queries.next_hour_disruption_model(spark, data_dir), "probability"
    ) == [0.5]
    assert collect_rows(
        queries.arrival_slip_model(spark, data_dir), "predicted_slip_seconds"
    ) == [0.0]
    assert collect_rows(
        queries.reason_category_model(spark, data_dir),
        "predicted_category",
        "confidence",
    ) == [(None, None)]


def test_never_disrupted_line_has_zero_disruption_probability(spark, warehouse):
    undisrupted_df = make_df(
        spark,
        "line_status",
        [reading(at("00:00") + timedelta(hours=hour), 1) for hour in range(5)],
    )
    examples_df = next_hour.build_hourly_examples(
        staging.dated_readings(undisrupted_df)
    )
    next_hour.train(warehouse, examples_df)
    forecast_df = next_hour.score(warehouse, examples_df.filter("disrupted IS NULL"))
    assert collect_rows(forecast_df, "ingested_hour", "probability") == [
        (at("05:00"), 0.0)
    ]


def test_reason_classifier_trains_on_single_label_with_empty_vocabulary(
    spark, warehouse
):
    rows = [
        reading("08:00", 9, reason="42!", disruption_category="Works"),
        reading("09:00", 9, reason="Unheard of"),
    ]
    labelled_df = reasons.labelled_reasons(make_df(spark, "line_status", rows))
    reasons.train(warehouse, labelled_df)
    assert (
        collect_rows(
            reasons.score(warehouse, labelled_df), "predicted_category", "confidence"
        )
        == [("works", 1.0)] * 2
    )


def test_cluster_count_does_not_exceed_distinct_profile_count(spark):
    lines_df = spark.createDataFrame(
        [("a", [0.0] * 24), ("b", [1.0] * 24), ("c", [0.0] * 24)],
        ["line_id", "profile"],
    )
    assert collect_rows(
        profiles.cluster_profiles(lines_df), "line_id", "cluster_id", "distance"
    ) == [
        ("a", 0, 0.0),
        ("b", 1, 0.0),
        ("c", 0, 0.0),
    ]


def test_empty_clusters_are_filled_with_profiles_farthest_from_centroid(spark):
    levels = (0.0, 0.0, 0.1, 0.4, 1.0)
    single_cluster_df = spark.createDataFrame(
        [([level] * 24, 0) for level in levels], ["profile", "cluster_id"]
    )
    assert [
        cluster
        for _, cluster in collect_rows(
            profiles.fill_empty_clusters(single_cluster_df, 3)
        )
    ] == [0, 0, 0, 2, 1]


def test_reason_classifier_learns_labels_distinguished_only_by_rare_words(
    spark, warehouse
):
    rare_word_labels = {
        "flooded": "weather",
        "flooded!": "weather",
        "strike": "staff",
        "strike!": "staff",
    }
    labels = dict.fromkeys(generate_texts(), "works") | rare_word_labels
    rows = [
        reading("08:00", 9, reason=reason, disruption_category=label)
        for reason, label in labels.items()
    ]
    labelled_df = reasons.labelled_reasons(make_df(spark, "line_status", rows))
    reasons.train(warehouse, labelled_df)
    assert (
        dict(
            collect_rows(
                reasons.score(warehouse, labelled_df), "reason", "predicted_category"
            )
        )
        == labels
    )


def test_slip_model_fits_constant_ten_hour_slip(spark, warehouse):
    examples_df = spark.range(500).select(
        timestamp_seconds("id").alias("predicted_at"),
        lit(36_000.0).alias("slip_seconds"),
        *(lit("steady").alias(feature) for feature in slip.FACTORS),
    )
    slip.train(warehouse, examples_df)
    assert slip.score(
        warehouse, examples_df
    ).first().predicted_slip_seconds == pytest.approx(36_000, abs=1)
