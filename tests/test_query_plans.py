"""Properties of the physical plans that matter only at scale."""

import re

import pytest

from linepulse.feeds.polls import entries_of, ingest
from linepulse.feeds.registry import LINE_ARRIVALS, LINE_STATUS
from linepulse.models.marts import LINE_PERFORMANCE, STATION_RELIABILITY
from linepulse.plans.history import import_history
from linepulse.quality.validators import validate_line_status
from linepulse.queries import QUERIES
from linepulse.sources.exports import read_export, read_responses
from tests.support import at, make_df, explain_plan, reading, collect_rows


def test_line_performance_prunes_free_text_columns_and_aggregates_before_shuffle(
    spark, typical
):
    plan = explain_plan(
        LINE_PERFORMANCE.build(read_export(spark, typical, "line_status"))
    )
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    columns = re.findall(r"(\w+):", read_schema)
    assert columns == [
        "line_id",
        "line_name",
        "status_severity",
        "disruption_category",
        "ingested_at",
    ]
    assert "PushedFilters: [IsNotNull(line_id), IsNotNull(status_severity)]" in plan
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.index("HashAggregate") < operators.index("Exchange")


@pytest.mark.parametrize(
    "feed", [LINE_STATUS, LINE_ARRIVALS], ids=["status", "arrivals"]
)
def test_ingest_shuffles_payload_once_and_never_shuffles_flattened_rows(
    spark, typical, feed
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    responses_df = read_responses(session, typical, feed.name)
    operators = re.findall(
        r"^\(\d+\) (\w+)", explain_plan(entries_of(feed, responses_df)), re.MULTILINE
    )
    assert [op for op in operators if re.search("Exchange|Sort|Generate", op)] == [
        "Exchange",
        "Sort",
        "Generate",
    ]
    assert ") Exchange" not in explain_plan(ingest(feed, responses_df))


def test_station_ranking_shuffles_only_totals_histogram_to_single_partition(
    spark, typical
):
    plan = explain_plan(
        STATION_RELIABILITY.build(read_export(spark, typical, "station_disruptions"))
    )
    [exchange_input] = re.findall(
        r"Input \[\d+\]: \[(.*)\]\nArguments: SinglePartition", plan
    )
    assert re.findall(r"(\w+)#", exchange_input) == ["total_disruptions", "_ties"]


def test_last_7_days_filter_is_pushed_down_to_parquet_scan(spark, typical):
    assert "GreaterThanOrEqual(ingested_at" in explain_plan(
        QUERIES["disruptions_last_7_days"](spark, typical)
    )


def test_point_in_time_validation_prunes_history_partitions(spark, warehouse):
    readings = [
        reading("2025-03-01T00:00", 1),
        reading("2025-03-09T23:58", 1),
        reading("00:01", 1),
    ]
    import_history(warehouse, LINE_STATUS, make_df(spark, "line_status", readings))
    result_df = validate_line_status(warehouse.raw("line_status").read(), at("00:02"))
    assert re.search(
        r"PartitionFilters: .*>= 2025-03-09.*<= 2025-03-10", explain_plan(result_df)
    )
    assert collect_rows(result_df, "row_count") == [2]


@pytest.mark.parametrize(
    "query", ["line_availability", "prediction_slip", "waits_by_line_status"]
)
def test_poll_level_windows_are_partitioned_by_time_slice(spark, typical, query):
    partition_keys = re.findall(
        r"windowspecdefinition\((\w+)#", explain_plan(QUERIES[query](spark, typical))
    )
    assert set(partition_keys) == {"_slice"}


@pytest.mark.parametrize(
    "query",
    ["validate_station_disruptions", "arrivals_at_disrupted_stations", "status_as_of"],
)
def test_time_range_joins_avoid_nested_loops_and_python_udfs(spark, typical, query):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython",
        explain_plan(QUERIES[query](spark, typical)),
    )
