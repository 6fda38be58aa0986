"""Tests for analysis edge cases and for approximate aggregates against exact results."""

import logging
from datetime import date, timedelta
from math import ceil, floor
from random import Random

import pytest

from linepulse.analysis import line_patterns, queries, summaries
from linepulse.models import staging
from linepulse.quality.validators import VALIDATORS
from linepulse.sources.exports import read_export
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


@pytest.fixture
def readings(spark):
    return lambda *rows: staging.dated_readings(make_df(spark, "line_status", rows))


@pytest.fixture(params=["typical", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_by_local_hour_merges_repeated_dst_hour_and_respects_time_zone(readings):
    readings_df = readings(
        reading("2025-10-26T00:30", 2), reading("2025-10-26T01:30", 8)
    )
    assert collect_rows(line_patterns.by_local_hour(readings_df)) == [
        ("red", 7, 1, 2, 1, 5.0)
    ]
    lima_df = line_patterns.by_local_hour(readings_df, "America/Lima")
    assert collect_rows(lima_df, "local_weekday", "local_hour") == [(6, 19), (6, 20)]


def test_anomaly_requires_twelve_baseline_hours_with_nonzero_variance_in_prior_week(
    readings,
):
    def make_history(line_id, severities, spike_hour):
        hours = [*range(len(severities)), spike_hour]
        return [
            reading(at("00:00") + timedelta(hours=h), s, line_id)
            for h, s in zip(hours, [*severities, 20])
        ]

    baseline = [1, 2] * 6
    cases = {
        "in time": (baseline, 168),
        "too late": (baseline, 169),
        "flat": ([3] * 12, 12),
        "short": (baseline[1:], 12),
    }
    anomalies_df = line_patterns.anomalies(
        readings(
            *(row for line, case in cases.items() for row in make_history(line, *case))
        )
    )
    assert collect_rows(anomalies_df, "line_id", "baseline_hours", "baseline_mean") == [
        ("in time", 12, 1.5)
    ]


def test_lines_connected_via_trunk_share_incident_only_while_trunk_is_disrupted(
    spark, tmp_path
):
    stops = [("trunk", "A"), ("trunk", "B"), ("red", "A"), ("blue", "B")]
    episodes = [
        ("red", 1, 3),
        ("blue", 2, 4),
        ("trunk", 0, 1),
        ("red", 10, 11),
        ("blue", 12, 13),
        ("trunk", 11, 12),
    ]
    data_dir = write_exports(
        tmp_path,
        line_arrivals=[prediction("08:00", 60, *stop) for stop in stops],
        line_status=[
            reading(ts, severity, line)
            for line, start_hour, end_hour in episodes
            for ts, severity in (
                (f"{start_hour:02d}:00", 9),
                (f"{end_hour:02d}:00", 9),
                (f"{end_hour:02d}:30", 0),
            )
        ],
    )
    actual = collect_rows(
        queries.network_incidents(spark, data_dir),
        "started_at",
        "origin_line",
        "incident_lines",
    )
    assert [row[1:] for row in actual] == [
        ("trunk", 2),
        ("trunk", 2),
        ("blue", 1),
        ("red", 3),
        ("red", 3),
        ("red", 3),
    ]


@pytest.mark.parametrize(
    "query", [queries.network_incidents, queries.line_co_disruption]
)
def test_query_matches_reference_sql_on_network_with_two_trunks_and_large_hub(
    spark, tmp_path, query
):
    rng = Random(3)
    lines = [f"line {i}" for i in range(600)]
    stops = [(line, "hub") for line in lines[:300]] + [
        (line, f"s{rng.randrange(150)}") for line in lines * 2
    ]
    stops += [
        (trunk, f"s{i}")
        for trunk in ("east", "west")
        for i in rng.sample(range(150), 90)
    ]
    status_rows = [
        reading(at("00:00") + timedelta(minutes=15 * (start + step)), severity, line)
        for line in [*lines, *["east", "west"] * 40]
        for start in rng.sample(range(3000), 2)
        for step, severity in ((0, 9), (rng.randrange(8), 9), (8, 0))
    ]
    predictions = [prediction("08:00", 60, *stop) for stop in stops]
    data_dir = write_exports(
        tmp_path, line_arrivals=predictions, line_status=status_rows
    )
    assert_same_rows(
        query(spark, data_dir), run_reference_sql(query.__name__, data_dir)
    )


@pytest.mark.parametrize("feed", VALIDATORS)
def test_point_in_time_validation_matches_reference_replay(spark, awkward, feed):
    raw_df = read_export(spark, awkward, feed)
    replayed_rows = collect_rows(run_reference_sql(f"validate_{feed}", awkward))
    for as_of in map(at, ["2024-12-31T00:05", "2025-03-30T00:05"]):
        assert collect_rows(VALIDATORS[feed](raw_df, as_of)) == [
            row for row in replayed_rows if row[0] == as_of
        ]


def test_wait_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    approx_rows = collect_rows(queries.wait_quantiles_approx(spark, data_dir))
    exact_rows = collect_rows(run_reference_sql("sorted_waits", data_dir))
    for (*group, count, p50, p90, p99), (*key, waits) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert (group, count) == (key, len(waits))
        assert p50 <= p90 <= p99
        for estimate, quantile in zip((p50, p90, p99), summaries.QUANTILES.values()):
            assert (
                estimate
                in waits[
                    max(floor((quantile - 0.005) * count) - 1, 0) : ceil(
                        (quantile + 0.005) * count
                    )
                ]
            )


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    approx_rows = collect_rows(queries.feed_coverage_approx(spark, data_dir))
    for estimated, exact in zip(
        approx_rows,
        collect_rows(run_reference_sql("exact_feed_coverage", data_dir)),
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05)


def test_estimates_date_range_coverage_from_daily_sketches(spark):
    predictions_df = spark.range(300_000).selectExpr(
        "timestamp_seconds(id div 100000 * 86400) AS ingested_at",
        "string(id % 150000) AS station_id",
        "'red' AS line_id",
        "'' AS vehicle_id",
    )
    sketches_df = summaries.daily_coverage_sketches(predictions_df)
    [(stations, vehicles)] = collect_rows(
        summaries.coverage_between(sketches_df, date(1970, 1, 2), date(1970, 1, 3))
    )
    assert (stations, vehicles) == (pytest.approx(150_000, rel=0.05), 0)


def test_graph_queries_converge_quickly_on_long_chain_with_random_ids_and_hub(
    spark, tmp_path, caplog
):
    station_ids = [f"s{i:04d}" for i in range(1500)]
    Random(7).shuffle(station_ids)
    chain = station_ids[:1000]
    spokes = station_ids[1000:]
    arrivals = [
        prediction("08:00", index + 1, "long", station, vehicle_id="v")
        for index, station in enumerate(chain)
    ]
    for spoke in spokes:
        stops = enumerate((chain[-1], spoke), start=1)
        arrivals += [
            prediction("08:00", wait, spoke, station, vehicle_id="v")
            for wait, station in stops
        ]
    exports_dir = write_exports(
        tmp_path,
        line_arrivals=arrivals,
        station_disruptions=[notice("08:00", chain[0])],
    )

    def run_and_count_passes(query):
        caplog.clear()
        with caplog.at_level(logging.DEBUG, "linepulse.operators.graph"):
            return collect_rows(query(spark, exports_dir)), sum(
                ", pass " in message for message in caplog.messages
            )

    components, passes = run_and_count_passes(queries.station_network_components)
    assert (
        components == [(station, "s0000", 1500, 1) for station in sorted(station_ids)]
        and passes <= 9
    )
    reach, passes = run_and_count_passes(queries.disruption_reach)
    assert reach == sorted(
        (station, min(index, 1000), chain[0])
        for index, station in enumerate(station_ids)
    )
    assert passes <= 14
