"""Boundary tests for queries, using small inputs and hand-computed expected rows."""

from datetime import date, timedelta

import pytest

from linepulse.queries import QUERIES
from tests.support import (
    at,
    notice,
    prediction,
    reading,
    response,
    collect_rows,
    write_exports,
)

SUNDAY = date(2025, 3, 9)
MONDAY = date(2025, 3, 10)


@pytest.fixture
def result(spark, tmp_path):
    return lambda query, **tables: collect_rows(
        QUERIES[query](spark, write_exports(tmp_path / query, **tables))
    )


def test_status_as_of_is_inclusive_and_selects_first_entry_with_max_severity(result):
    readings = [
        reading("08:00", 3),
        reading("08:00", 9, reason="first"),
        reading("08:00", 9),
        reading("09:00", 0),
    ]
    cases = [
        (" RED ", "07:59:59.999999"),
        ("red", "08:00"),
        ("red", "2030-01-01T00:00"),
        (None, "09:00"),
    ]
    lookups = [
        {"lookup_id": key, "line_id": line, "asked_at": at(ts)}
        for key, (line, ts) in enumerate(cases)
    ]
    assert result("status_as_of", line_status=readings, status_lookups=lookups) == [
        (0, "red", at("07:59:59.999999"), None, 0, None, None, None),
        (1, "red", at("08:00"), at("08:00"), 3, 9, "Unknown", "first"),
        (2, "red", at("2030-01-01T00:00"), at("09:00"), 1, 0, "Unknown", ""),
        (3, None, at("09:00"), None, 0, None, None, None),
    ]


def test_episode_spans_midnight_and_feed_gaps_and_ends_at_severity_six(result):
    states = [
        ("2025-03-09T23:00", 7),
        ("05:00", 0),
        ("05:00", 12),
        ("05:00:00.5", 6),
        ("06:00", 7),
    ]
    assert result(
        "line_disruption_episodes", line_status=[reading(*state) for state in states]
    ) == [
        ("red", at("2025-03-09T23:00"), at("05:00"), at("05:00:00.5"), 21600.5, 2, 12),
        ("red", at("06:00"), at("06:00"), None, None, 1, 7),
    ]


def test_state_duration_is_capped_at_fifteen_minutes_and_split_at_midnight(result):
    readings = [
        reading("2025-03-09T23:45", 6),
        reading("2025-03-09T23:50", 7),
        reading("01:00", 0),
    ]
    assert result("line_availability", line_status=readings) == [
        ("red", SUNDAY, 900, 600, pytest.approx(100 / 3)),
        ("red", MONDAY, 1200, 300, 75),
    ]


def test_status_transitions_count_only_consecutive_hours(result):
    hours = [
        ("2025-03-09T23:59", 4),
        ("00:00", 4),
        ("01:00", 10),
        ("03:00", 16),
        ("04:00", 17),
    ]
    assert result(
        "service_status_transitions", line_status=[reading(*hour) for hour in hours]
    ) == [
        ("red", "Good", "Good", 1, 0.5),
        ("red", "Good", "Minor Issues", 1, 0.5),
        ("red", "Severe Disruption", "Suspended", 1, 1),
    ]


def test_rolling_health_includes_six_preceding_days_and_ties_share_a_rank(result):
    readings = [
        reading("2025-03-03T23:59", 20),
        reading("2025-03-04T00:00", 8),
        reading("00:00", 0),
    ]
    readings += [reading("12:00", 4, "blue"), reading("12:00", 30, "grey")]
    assert result("rolling_line_health", line_status=readings) == [
        ("blue", MONDAY, 1, 1, 0, 80, 1),
        ("grey", MONDAY, 1, 1, 1, 0, 3),
        ("red", date(2025, 3, 3), 1, 1, 1, 0, 1),
        ("red", date(2025, 3, 4), 2, 2, 2, 30, 1),
        ("red", MONDAY, 2, 2, 1, 80, 1),
    ]


def test_rollup_weeks_start_on_monday_at_midnight(result):
    readings = [
        reading("2025-03-09T23:59", 7),
        reading("00:00", 9),
        reading("00:59", 11),
        reading("00:30", 6),
    ]
    weeks = [
        (None, (3, 1, 2, 9)),
        (date(2025, 3, 3), (1, 1, 1, 7)),
        (MONDAY, (2, 1, 1, 10)),
    ]
    assert result("disruption_rollup", line_status=readings) == [
        (line, week, cause, *totals)
        for line in (None, "red")
        for week, totals in weeks
        for cause in (None, "None")
    ]


def test_waits_join_to_status_at_most_twenty_minutes_old(result):
    readings = [reading("08:00", 0), reading("08:00", 7), reading("09:00", 6)]
    waits = [
        ("08:00", 10),
        ("08:20", 30),
        ("08:20:00.000001", 50),
        ("07:59", 60),
        ("09:05", 70),
        ("09:05", 0),
    ]
    arrivals = [prediction(*wait) for wait in waits]
    assert result(
        "waits_by_line_status", line_status=readings, line_arrivals=arrivals
    ) == [
        ("red", "disrupted", 2, 20, 30),
        ("red", "normal", 1, 70, 70),
        ("red", "unknown", 2, 55, 60),
    ]


def test_notice_affects_arrivals_for_exactly_thirty_five_minutes(result):
    timestamps = [
        "2025-03-09T23:39:59",
        "2025-03-09T23:40",
        "00:15",
        "00:15",
        "00:15:00.000001",
    ]
    arrivals = [
        *(prediction(ts, 60) for ts in timestamps),
        prediction("00:00", 60, station_id=""),
    ]
    notices = [notice("2025-03-09T23:40", station) for station in ("A", " a", "")]
    assert result(
        "arrivals_at_disrupted_stations",
        line_arrivals=arrivals,
        station_disruptions=notices,
    ) == [
        ("red", SUNDAY, 2, 1, 1),
        ("red", MONDAY, 4, 2, 1),
    ]


def test_only_headways_under_sixty_seconds_including_zero_are_bunched(result):
    waits = [("u", 100), ("u", 900), ("v", 160), ("w", 160), ("x", 219), ("", 5)]
    arrivals = [
        prediction("08:00", wait, vehicle_id=vehicle, platform_name="North")
        for vehicle, wait in waits
    ]
    assert result("platform_headways", line_arrivals=arrivals) == [
        ("red", "a", "North", 3, 119 / 3, 60, 2)
    ]


def test_prediction_slip_compares_estimates_at_most_twenty_minutes_apart(result):
    estimates = [
        ("2025-03-09T23:50", "01:00"),
        ("00:10", "00:58:30"),
        ("00:10", "02:00"),
        ("00:30:01", "01:00"),
    ]
    trip = {"vehicle_id": "v", "destination_id": "Z"}
    arrivals = [
        prediction(ts, 60, expected_arrival=at(eta), **trip) for ts, eta in estimates
    ]
    assert result("prediction_slip", line_arrivals=arrivals) == [
        ("red", "v", "a", "Z", at("2025-03-09T23:50"), at("00:10"), at("01:00"), -90)
    ]


def test_station_link_requires_at_least_ten_percent_of_departures_within_one_hour(
    result,
):
    trips = (
        [{"A": 60, "B": 180}] * 9
        + [{"A": 60, "C": 3600, "D": 3601}]
        + [{"Y": 5, "X": 5}] * 10
        + [{"X": 5, "Z": 9}]
    )
    arrivals = [
        prediction("08:00", wait, station_id=station, vehicle_id=f"v{i}")
        for i, trip in enumerate(trips)
        for station, wait in trip.items()
    ]
    assert result("station_links", line_arrivals=arrivals) == [
        ("red", "a", "b", 9, 120),
        ("red", "a", "c", 1, 3540),
        ("red", "x", "y", 10, 0),
    ]


def test_co_disruption_compares_only_hours_reported_by_both_lines(result):
    stops = [
        ("red", "A"),
        ("red", "B"),
        ("blue", "A"),
        ("blue", "B"),
        ("silent", "B"),
        ("far", "C"),
    ]
    hours = [
        ("2025-01-01T08:00", 7, 7),
        ("08:00", 6, 7),
        ("09:00", 0, 0),
        ("10:59", 0, 0),
    ]
    readings = [
        reading(ts, level, line)
        for ts, *levels in hours
        for line, level in zip(("blue", "red"), levels)
    ]
    arrivals = [prediction("08:00", 60, *stop) for stop in stops]
    assert result(
        "line_co_disruption",
        line_arrivals=arrivals,
        line_status=[*readings, reading("11:00", 9)],
    ) == [
        ("blue", "red", 2, 4, 1, 2, 1, 2),
        ("blue", "silent", 1, 0, 0, 0, 0, None),
        ("red", "silent", 1, 0, 0, 0, 0, None),
    ]


def test_feed_gap_requires_more_than_twenty_minutes_without_data(result):
    readings = [reading(ts, 0) for ts in ("2025-03-09T23:50", "00:10", "00:30:00.5")]
    assert result(
        "feed_gaps", line_status=[*readings, reading("00:00", 0, "blue")]
    ) == [
        ("blue", at("00:00"), None, 1800.5),
        ("red", at("00:10"), at("00:30:00.5"), 1200.5),
    ]


def test_label_used_for_both_normal_and_disrupted_severities_is_a_conflict(result):
    labelled = [
        (6, "red", "Good"),
        (6, "blue", "Good"),
        (6, " RED", "Good"),
        (7, "red", "Good"),
        (7, "red", None),
    ]
    readings = [
        reading(None, severity, line, status_severity_description=label)
        for severity, line, label in labelled
    ]
    assert result("severity_label_audit", line_status=readings) == [
        (6, "Good", 3, 2, False, 0.75, True),
        (7, "Good", 1, 1, True, 0.25, True),
        (7, "Unknown", 1, 1, True, 1, False),
    ]


def test_name_audit_lists_only_stations_with_suspect_names(result):
    # Synthetic example of an advisory message stored as a station name.
    notices = [
        notice(None),
        notice(None, "a ", "Lift is out", description="Lift is out"),
        notice(None, "A", None),
    ]
    valid_notice = notice(None, "B", "Birch")
    names = [{"station_id": "A", "station_name": "Alder"}]
    actual = result(
        "station_name_audit",
        station_disruptions=[*notices, valid_notice],
        station_names=names,
    )
    assert actual == [("a", 3, 2, 1, "Alder", 2, 11)]


def test_each_raw_row_is_dropped_for_one_reason_or_reaches_its_mart(result):
    assert result(
        "layer_reconciliation",
        line_status=[
            reading("00:00", 99),
            reading("00:00", None),
            reading("00:00", None, None),
        ],
        line_arrivals=[
            prediction("2025-03-09T23:59:59", wait) for wait in (0, 1, None)
        ],
        station_disruptions=[notice(None), notice(None, None)],
    ) == [
        ("line_arrivals", SUNDAY, 3, 0, 2, 1, None),
        ("line_status", MONDAY, 3, 1, 1, 1, 1),
        ("station_disruptions", None, 2, 1, 0, 1, 1),
    ]


def test_only_exact_duplicates_are_removed_as_replays(result):
    overrides = [
        {},
        {"line_id": "Red"},
        {},
        {"vehicle_id": ""},
        {"ingested_at": at("08:00:30")},
    ]
    arrivals = [
        prediction("08:00", 60, id=i) | override for i, override in enumerate(overrides)
    ]
    actual = result("remove_replayed_arrivals", line_arrivals=arrivals)
    assert [(row[0], row[-1]) for row in actual] == [(0, 2), (1, 1), (3, 1), (4, 1)]


def test_reprocessing_reports_hours_with_dropped_readings(result):
    hours = [("08:00", 20), ("08:00", 20), ("08:15", 0), ("09:00", 21), ("10:00", 0)]
    assert result(
        "reprocess_line_performance", line_status=[reading(*hour) for hour in hours]
    ) == [
        (
            "red",
            "Red",
            at("08:00"),
            3,
            2,
            33.3,
            50,
            "Severe Disruption",
            "Minor Issues",
        ),
        ("red", "Red", at("09:00"), 1, 0, 0, None, "Suspended", None),
    ]


def test_zero_wait_is_inserted_and_missing_wait_is_filtered(result):
    payload = [{"lineId": "red", "timeToStation": 0}] * 2 + [
        {"timeToStation": 5},
        {"lineId": "red"},
    ]
    polls = [
        response(1, payload),
        response(2, {"timeToStation": -1}),
        response(3, payload, http_status=500),
    ]
    assert result("arrivals_per_line", arrival_responses=[*polls, polls[0]]) == [
        (1, "", 1, 3, 1),
        (1, "red", 2, 3, 1),
        (2, None, 0, 0, 1),
    ]


# Two lines named Red, one of them renamed during its latest hour, plus a line with a null timestamp.
LINE_READINGS = [
    reading("2025-03-03T23:59", 10),
    reading("2025-03-04T08:00", 7),
    *(reading("08:30", severity) for severity in (0, 7)),
    reading("08:45", 2, "ruby", line_name="amber"),
    reading("08:00", 2, "ruby"),
    reading(None, 20, "grey", line_name="grey"),
]
EXPECTED_LINE_VIEWS = {
    "latest_line_performance": [
        ("grey", "Grey", 20, 20, 0, "Suspended", 100, None),
        ("red", "Red", 3.5, 7, 82.5, "Good", 50, at("08:00")),
        ("ruby", "Red", 2, 2, 90, "Good", 0, at("08:00")),
    ],
    "line_cards": [
        ("grey", "Grey", 0, "Suspended", 100, 1),
        ("red", "Red", 82, "Good", 50, 2),
        ("ruby", "Red", 90, "Good", 0, 3),
    ],
    "line_disruption_summary": [
        ("Amber", 0, 2, 2, 3),
        ("Grey", 100, 20, 20, 2),
        ("Red", 250, 5.625, 10, 1),
    ],
    "severity_heatmap": [
        ("Amber", *[None] * 8, 2, *[None] * 15),
        ("Red", *[None] * 8, 12.5 / 3, *[None] * 14, 10),
    ],
    "severity_heatmap_latest": [("Red", 8, 2.75)],
    "health_ranking": [
        ("grey", "Grey", None, 0, "Suspended", 6),
        ("red", "Red", at("2025-03-03T23:00"), 50, "Minor Issues", 5),
        ("red", "Red", at("2025-03-04T08:00"), 65, "Minor Issues", 4),
        ("red", "Red", at("08:00"), 82.5, "Good", 3),
        ("ruby", "Amber", at("08:00"), 90, "Good", 1),
        ("ruby", "Red", at("08:00"), 90, "Good", 1),
    ],
    "disruptions_last_7_days": [("red", MONDAY, 3, 2, 2), ("ruby", MONDAY, 2, 0, 0)],
    "avg_severity_by_line": [("grey", 1, 20), ("red", 4, 6), ("ruby", 2, 2)],
    "raw_volume_by_hour": [
        (None, 1),
        (at("2025-03-03T23:00"), 1),
        (at("2025-03-04T08:00"), 1),
        (at("08:00"), 4),
    ],
}


@pytest.mark.parametrize("view", EXPECTED_LINE_VIEWS)
def test_line_view_returns_expected_rows(result, view):
    assert result(view, line_status=LINE_READINGS) == EXPECTED_LINE_VIEWS[view]


def test_tied_stations_share_rank_but_not_position_and_top_list_is_limited_to_twenty(
    result,
):
    notices = [notice("08:00", f"S{i:02d}", "Same") for i in range(20)]
    notices += [
        notice(at("08:00") + timedelta(days=i % 4), "Z", "Zed") for i in range(6)
    ]
    tied_rows = [(f"s{i:02d}", "Same", 1, 1, 2, "Good", i + 2) for i in range(20)]
    most_disrupted = ("z", "Zed", 6, 1.5, 1, "Fair", 1)
    assert result("station_league_table", station_disruptions=notices) == [
        *tied_rows,
        most_disrupted,
    ]
    assert result("most_disrupted_stations", station_disruptions=notices) == [
        *tied_rows[:19],
        most_disrupted,
    ]


def test_monitored_station_grade_thresholds_are_zero_five_and_fifteen_notices(result):
    counts = {"A": 0, "B": 5, "C": 15, "D": 15, "E": 16}
    notices = [
        notice("08:00", station.lower())
        for station, count in counts.items()
        for _ in range(count)
    ]
    names = [{"station_id": station, "station_name": "Any"} for station in counts]
    assert result(
        "monitored_station_grades", station_disruptions=notices, station_names=names
    ) == [
        ("A", "Any", 0, None, "Excellent", 1),
        ("B", "Any", 5, at("08:00"), "Good", 2),
        ("C", "Any", 15, at("08:00"), "Fair", 3),
        ("D", "Any", 15, at("08:00"), "Fair", 3),
        ("E", "Any", 16, at("08:00"), "Poor", 5),
    ]
