"""What each feed makes of its payloads. The payloads, broken ones included, are made up for the tests."""

import pytest

from linepulse.feeds.polls import entries_of, ingest, summarise_polls
from linepulse.feeds.registry import LINE_ARRIVALS, LINE_STATUS, STATION_DISRUPTIONS
from linepulse.feeds.responses import field_profile, parse_responses
from linepulse.sources.exports import read_responses
from linepulse.sources.landing import land, read_landed
from tests.support import (
    BODIES_WITH_TRAILING_TEXT,
    at,
    make_df,
    response,
    collect_rows,
    status_document,
)


@pytest.fixture
def landed(spark):
    return lambda *responses: make_df(spark, "status_responses", responses)


@pytest.fixture
def disruptions(spark):
    names_df = make_df(
        spark, "station_names", [{"station_id": "A", "station_name": "Alder"}]
    )
    return STATION_DISRUPTIONS.using({"station_names": names_df})


def rejection_reasons(feed, responses_df):
    return dict(
        collect_rows(
            summarise_polls(feed, entries_of(feed, responses_df)),
            "poll_id",
            "rejected_for",
        )
    )


def test_line_statuses_explode_to_rows_and_missing_keys_use_defaults(landed):
    delayed = {
        "statusSeverity": 9,
        "reason": "Signals",
        "disruption": {"category": "Works"},
    }
    body = [
        {"id": " Red", "name": "Red", "lineStatuses": [delayed, delayed]},
        {"lineStatuses": [{}]},
        {"id": None},
    ]
    df = ingest(LINE_STATUS, landed(response(1, body)))
    assert collect_rows(
        df, "line_id", "line_name", "status_severity", "reason", "disruption_category"
    ) == [
        ("", "", 0, None, None),
        (" Red", "Red", 9, "Signals", "Works"),
        (" Red", "Red", 9, "Signals", "Works"),
    ]


def test_one_invalid_response_rejects_entire_status_poll_with_reason(landed):
    invalid_responses = {
        "http_error": response(0, [], http_status=404),
        "malformed": response(1, '[{"id": "red"'),
        "null_status_list": response(
            2, [{"id": "blue"}, {"id": "red", "lineStatuses": None}]
        ),
        "null_line_id": response(3, status_document(1, line_id=None)),
        "null_status_severity": response(4, status_document(1, "7")),
    }
    responses_df = landed(
        *invalid_responses.values(),
        *(response(poll_id, status_document(1)) for poll_id in range(6))
    )
    assert rejection_reasons(LINE_STATUS, responses_df) == {
        **dict(enumerate(invalid_responses)),
        5: None,
    }
    assert collect_rows(ingest(LINE_STATUS, responses_df), "poll_id") == [5]


@pytest.mark.parametrize("severity", [None, 7.0, True, 2**31, 10**30])
def test_severity_must_be_a_32_bit_integer(landed, severity):
    assert rejection_reasons(
        LINE_STATUS, landed(response(1, status_document(severity)))
    ) == {1: "null_status_severity"}


def test_trailing_text_after_json_rejects_poll(landed):
    responses_df = landed(
        *(
            response(poll_id, body)
            for poll_id, body in enumerate(BODIES_WITH_TRAILING_TEXT)
        )
    )
    assert set(rejection_reasons(LINE_STATUS, responses_df).values()) == {"malformed"}
    assert ingest(LINE_ARRIVALS, responses_df).isEmpty()


def test_redelivered_responses_are_deduplicated(landed):
    responses_df = landed(
        *[response(1, status_document(3))] * 3000, response(2, status_document(4))
    )
    assert collect_rows(ingest(LINE_STATUS, responses_df), "status_severity") == [3, 4]


def test_departed_vehicles_are_filtered_out_regardless_of_other_fields(landed):
    body = [
        {"lineId": None},
        {"timeToStation": -1, "naptanId": None},
        {"timeToStation": 0, "expectedArrival": "due"},
    ]
    df = ingest(LINE_ARRIVALS, landed(response(1, body)))
    assert collect_rows(
        df, "line_id", "station_id", "time_to_station", "expected_arrival"
    ) == [("", "", 0, None)]


def test_invalid_time_to_station_rejects_poll(landed):
    arrivals = [{"timeToStation": wait} for wait in (5, None, "-1")]
    responses_df = landed(response(1, arrivals[:2]), response(2, arrivals[2]))
    assert rejection_reasons(LINE_ARRIVALS, responses_df) == {
        1: "null_time_to_station",
        2: "null_time_to_station",
    }


def test_station_name_uses_lookup_table_then_falls_back_to_payload(landed, disruptions):
    stops = [
        {"atcoCode": "a", "commonName": None},
        {"atcoCode": "A ", "commonName": "Padded"},
        {"atcoCode": "B"},
    ]
    body = [
        {"stationAtcoCode": "unused", "affectedStops": stops},
        {"stationAtcoCode": "A", "affectedStops": None},
        {},
    ]
    df = ingest(
        disruptions, landed(response(1, body), response(1, "<html>", http_status=404))
    )
    assert collect_rows(df, "station_id", "station_name") == [
        ("", "Unknown Station"),
        ("A", "Alder"),
        ("A ", "Padded"),
        ("B", "Unknown Station"),
        ("a", "Alder"),
    ]


def test_landed_responses_round_trip_and_missing_poll_id_raises(
    spark, awkward, landed, tmp_path
):
    responses_df = read_responses(spark, awkward, "line_status")
    land(responses_df, str(tmp_path))
    assert collect_rows(read_landed(spark, str(tmp_path))) == collect_rows(responses_df)
    land(landed(response(None, [])), str(tmp_path))
    with pytest.raises(Exception, match="lacks poll_id"):
        ingest(LINE_STATUS, read_landed(spark, str(tmp_path)))


def test_missing_lookup_table_is_named_in_error():
    with pytest.raises(ValueError, match="station_names"):
        STATION_DISRUPTIONS.using({})


def test_ids_do_not_depend_on_order_partitioning_or_redelivery(spark, awkward):
    responses_df = read_responses(spark, awkward, "line_arrivals")
    replayed_df = responses_df.union(responses_df).repartition(5)
    assert collect_rows(ingest(LINE_ARRIVALS, replayed_df)) == collect_rows(
        ingest(LINE_ARRIVALS, responses_df)
    )


def test_field_profile_uses_last_value_of_duplicate_key(landed):
    responses_df = landed(
        response(1, '[{"a": 1, "a": null, "b": []}, {}]', "08:00"),
        response(2, '{"a": null, "A": "null", "a": ""}', "09:00"),
        response(3, '{"a": 1}', "10:00", http_status=500),
    )
    assert collect_rows(
        field_profile({"feed": parse_responses(responses_df)}).drop("feed")
    ) == [
        ("A", 1, 0, 2, at("09:00"), at("09:00")),
        ("a", 1, 1, 1, at("08:00"), at("09:00")),
        ("b", 1, 0, 2, at("08:00"), at("08:00")),
    ]
