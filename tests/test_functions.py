"""Tests for the scoring, text normalisation, time bucketing and payload parsing functions."""

from datetime import date
from fractions import Fraction
from math import copysign, floor

import pytest
from pyspark.sql.functions import array_size, col, lit, struct

from linepulse.functions.clock import HOUR, slot_start, utc_date, utc_hour_of_day
from linepulse.functions.payload import parse_documents, parse_iso_timestamp
from linepulse.functions.scores import (
    DEFAULT_SCORING,
    Scoring,
    percentage,
    rounded_ratio,
)
from linepulse.functions.text import clean_id, title_case
from linepulse.operators.frames import alias_expressions
from tests.support import BODIES_WITH_TRAILING_TEXT, at


@pytest.fixture
def evaluated(spark):
    """Return a helper that evaluates a column expression and maps each input to its result."""

    def evaluate(expression, schema, inputs):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        return dict(
            zip(
                inputs,
                spark.createDataFrame(rows, schema)
                .select(expression)
                .toArrow()[0]
                .to_pylist(),
            )
        )

    return evaluate


def test_health_score_drops_five_points_per_severity_and_is_clamped(evaluated):
    expected = {0: 100.0, 6: 70.0, 9: 55.0, 20: 0.0, 25: 0.0, -5: 100.0}
    assert (
        evaluated(
            DEFAULT_SCORING.health_score(col("severity"), lit(1)),
            "severity long",
            expected,
        )
        == expected
    )


def test_service_band_uses_rounded_score(evaluated):
    band = DEFAULT_SCORING.service_band(
        DEFAULT_SCORING.health_score(col("total"), lit(100))
    )
    expected = {
        401: "Good",
        402: "Minor Issues",
        1001: "Minor Issues",
        1601: "Severe Disruption",
        1602: "Suspended",
    }
    assert evaluated(band, "total long", expected) == expected


def test_reliability_grade_upper_bounds_are_inclusive(evaluated):
    expected = {0: "Excellent", 1: "Good", 5: "Good", 6: "Fair", 15: "Fair", 16: "Poor"}
    assert (
        evaluated(
            DEFAULT_SCORING.reliability_grade(col("total")), "total long", expected
        )
        == expected
    )


def test_thresholds_are_configurable(evaluated):
    lenient = Scoring(disrupted_above=10)
    assert evaluated(
        lenient.is_disrupted(col("severity")), "severity int", [10, 11]
    ) == {10: False, 11: True}


def test_percentage_is_null_for_zero_denominator(evaluated):
    expected = {
        (10, 100): 10.0,
        (0, 100): 0.0,
        (50, 50): 100.0,
        (1, 16): 6.3,
        (0, 0): None,
    }
    assert (
        evaluated(
            percentage(col("part"), col("whole")), "part long, whole long", expected
        )
        == expected
    )


def test_rounded_ratio_rounds_half_away_from_zero(evaluated):
    expected = {
        (num, denom): copysign(
            floor(abs(Fraction(100 * num, denom)) + Fraction(1, 2)), num
        )
        / 100
        for num in range(-300, 301)
        for denom in (1, 3, 8, 200, 1000)
    }
    assert (
        evaluated(
            rounded_ratio(col("top"), col("bottom"), 2),
            "top long, bottom long",
            expected,
        )
        == expected
    )


def test_title_case_treats_non_alphanumeric_characters_as_word_boundaries(evaluated):
    expected = {
        "o'wen-quay 2ND": "O'Wen-Quay 2nd",
        " ÉTOILE_west  &\tquay- side ": " Étoile_West  &\tQuay- Side ",
        "a$b\\c\0 d": "A$B\\C\0 D",
        "\U0001f689halt": "\U0001f689Halt",
        "": "",
        None: None,
    }
    assert evaluated(title_case("name"), "name string", expected) == expected


def test_clean_id_trims_spaces_only(evaluated):
    expected = {"  RED ": "red", "Red\t": "red\t", "É": "é", " ": "", None: None}
    assert evaluated(clean_id("id"), "id string", expected) == expected


def test_time_buckets_use_utc_and_handle_pre_epoch_timestamps(evaluated):
    buckets = struct(
        *alias_expressions(
            {
                "start": slot_start("t", HOUR),
                "day": utc_date("t"),
                "h": utc_hour_of_day("t"),
            }
        )
    )
    expected = {
        at("2025-03-30T23:59:59.999999"): {
            "start": at("2025-03-30T23:00"),
            "day": date(2025, 3, 30),
            "h": 23,
        },
        at("2025-03-31T00:00"): {
            "start": at("2025-03-31T00:00"),
            "day": date(2025, 3, 31),
            "h": 0,
        },
        at("1969-12-31T23:30"): {
            "start": at("1969-12-31T23:00"),
            "day": date(1969, 12, 31),
            "h": 23,
        },
    }
    assert evaluated(buckets, "t timestamp", expected) == expected


def test_parse_iso_timestamp_accepts_only_calendar_date_formats(evaluated):
    valid = {
        "2025-03-10T08:30:15Z": "08:30:15",
        "2025-03-10T09:30:15.25+01:00": "08:30:15.250",
        "2025-03-10T05:00:15-0330": "08:30:15",
        "2025-03-10T08:30:15.1234567Z": "08:30:15.123456",
        "2025-03-10 08:30": "08:30",
        "20250310T083015Z": "08:30:15",
        "2025-03-10": "00:00",
    }
    invalid = [
        "08:30:15",
        "T08:30:15",
        "2025",
        "2025-03",
        "2025-02-30T08:00:00Z",
        "2025-03-10T25:00:00Z",
        "now",
        "",
    ]
    expected = {text: at(time) for text, time in valid.items()} | dict.fromkeys(
        [*invalid, None]
    )
    assert (
        evaluated(parse_iso_timestamp(col("text")), "text string", expected) == expected
    )


def test_parse_documents_requires_single_object_or_array_of_objects(evaluated):
    # The malformed bodies are synthetic.
    valid = {"[]": 0, "{}": 1, ' \n{"a": [1, {}]}\n': 1, '[{"a": 1, "a": 2},\n {}]': 2}
    malformed = [
        "",
        "null",
        "3",
        '"{}"',
        "[null]",
        '[{}, "{}"]',
        "[[]]",
        "[{}",
        "[{},]",
        "{},{}",
        "[] x",
        "[]}",
        "[]]",
    ]
    nonstandard_json = ["{'a': 1}", '{"a": NaN}', '{"a": 01}', "{a: 1}"]
    expected = valid | dict.fromkeys(
        [*malformed, *nonstandard_json, *BODIES_WITH_TRAILING_TEXT, None]
    )
    for document_type in ("struct<>", "map<string, string>", "struct<a: variant>"):
        assert (
            evaluated(
                array_size(parse_documents(col("body"), document_type)),
                "body string",
                expected,
            )
            == expected
        )
