"""Performance tests that check how much data jobs sort, shuffle and rewrite."""

import re
from datetime import date, timedelta
from unittest.mock import patch

import pytest

from linepulse.feeds.registry import LINE_ARRIVALS, LINE_STATUS, STATION_DISRUPTIONS
from linepulse.models.marts import LINE_PERFORMANCE
from linepulse.plans.history import import_history, load_polls
from linepulse.plans.incremental import AdmissionRule, refresh_mart, rebuild_mart
from linepulse.plans.maintenance import apply_retention, backfill_station_names, compact
from linepulse.plans.policy import without_faulty_readings
from linepulse.quality import audits
from linepulse.queries import QUERIES
from linepulse.session import FILES_PER_TASK
from linepulse.sources import landing
from linepulse.sources.replay import ReplaySource
from linepulse.sources.warehouse import Warehouse
from tests.support import (
    at,
    make_df,
    notice,
    prediction,
    reading,
    response,
    collect_rows,
    status_document,
    write_exports,
)


@pytest.fixture
def session(spark):
    """Return a session that uses Spark's default limit on concurrent output file writers."""
    default_session = spark.newSession()
    default_session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    return default_session


@pytest.fixture
def sorting_session(spark):
    """Return a session with concurrent writers explicitly disabled, so date-partitioned writes require a sort."""
    single_writer_session = spark.newSession()
    single_writer_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "0")
    return single_writer_session


def get_write_plan_nodes(spark, path_pattern):
    """Return the final physical plan's node names for each write so far to a path matching `path_pattern`."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    )
    writes = (
        plan
        for plan in plans
        if re.search(rf"^Arguments: file:\S*{path_pattern}", plan, re.MULTILINE)
    )
    return [
        re.findall(r"(\w+) \(\d+\)", re.split("== Initial Plan|\n\n", plan)[0])
        for plan in writes
    ]


@pytest.fixture
def run_unsorted(session, tmp_path, monkeypatch):
    """Return a helper that runs a query on the given tables and asserts it writes to `output_dir` without a sort."""
    for module in ("warehouse", "replay"):
        monkeypatch.setattr(
            f"linepulse.sources.{module}.scratch_path",
            lambda _, label: str(tmp_path / label),
        )

    def run(query_name, output_dir, **tables):
        result = QUERIES[query_name](
            session, write_exports(tmp_path / "exports", **tables)
        )
        writes = get_write_plan_nodes(session, f"{tmp_path}/{output_dir}")
        assert writes and all(
            "WriteFiles" in nodes and "Sort" not in nodes for nodes in writes
        )
        return result

    return run


def predictions():
    return [
        prediction(ts, wait)
        for wait in (30, 20, 10)
        for ts in (None, "2024-01-01T08:00", "08:00")
    ]


def test_compaction_writes_one_file_per_partition_without_sorting(run_unsorted):
    result = run_unsorted(
        "compact_raw_history", "warehouse/raw", line_arrivals=predictions()
    )
    assert (
        collect_rows(
            result, "row_count", "seconds_total", "files_before", "files_after"
        )
        == [(3, 60, 3, 1)] * 3
    )


def test_compaction_does_not_sort_when_concurrent_writers_are_disabled(
    sorting_session, tmp_path
):
    warehouse = Warehouse(sorting_session, str(tmp_path))
    for _ in range(2):
        import_history(
            warehouse,
            LINE_ARRIVALS,
            make_df(sorting_session, "line_arrivals", predictions()),
            required=(),
        )
    raw = warehouse.raw("line_arrivals")
    before = collect_rows(raw.read()), raw.schema, raw.marks
    assert collect_rows(compact(raw), "files_after") == [1, 1, 1]
    assert (collect_rows(raw.read()), raw.schema, raw.marks) == before
    rewrites = get_write_plan_nodes(sorting_session, f"{raw.data_path}/write=[456]_")
    assert [nodes.count("Sort") for nodes in rewrites] == [0, 0, 0]


def test_correction_deduplicates_only_polls_with_duplicates(spark):
    replayed = [
        reading(ts, severity) for ts in ("08:00", None) for severity in (1, 1, 2)
    ]
    raw_df = make_df(
        spark, "line_status", [*replayed, reading("08:15", 1), reading("08:15", 2)]
    )
    with patch.object(
        audits, "collapse_copies", wraps=audits.collapse_copies
    ) as dedup_spy:
        corrected_df = without_faulty_readings(raw_df)
    assert collect_rows(dedup_spy.call_args.args[0], "id") == [
        row["id"] for row in replayed
    ]
    assert collect_rows(corrected_df) == collect_rows(audits.collapse_copies(raw_df))


@pytest.mark.parametrize("max_bytes", [0, 2**20])
def test_hash_collisions_are_not_treated_as_duplicates(spark, max_bytes):
    # Spark's hash skips nulls, so rows with the same string in either of two adjacent columns collide.
    colliding = [
        reading("08:00", 1, reason="x"),
        reading("08:00", 1, disruption_category="x"),
    ]
    raw_df = make_df(
        spark,
        "line_status",
        [*colliding, reading("09:00", 1), reading("09:00", 1), reading(None, 1)],
    )
    actual_df = audits.deduplicate_sparse(raw_df, max_bytes)
    expected_df = audits.collapse_copies(raw_df)
    assert collect_rows(actual_df, "copies") == [1, 1, 1, 2]
    assert (actual_df.dtypes, collect_rows(actual_df)) == (
        expected_df.dtypes,
        collect_rows(expected_df),
    )


def test_changing_admission_rule_recomputes_only_partitions_with_polled_rows(
    spark, warehouse
):
    import_history(
        warehouse,
        LINE_STATUS,
        make_df(spark, "line_status", [reading("2025-03-01T08:00", 1)]),
    )
    load_polls(
        warehouse,
        LINE_STATUS,
        make_df(spark, "status_responses", [response(1, status_document(99))]),
    )
    assert collect_rows(rebuild_mart(warehouse, LINE_PERFORMANCE), "max_severity") == [
        1,
        99,
    ]
    for rule, severities in (
        (AdmissionRule.VALID_POLLS, [1]),
        (AdmissionRule.ALL_ROWS, [1, 99]),
    ):
        version = warehouse.mart(LINE_PERFORMANCE.name).version
        refresh_mart(warehouse, LINE_PERFORMANCE, rule)
        mart = warehouse.mart(LINE_PERFORMANCE.name)
        assert collect_rows(mart.read(), "max_severity") == severities
        assert mart.dates_changed_since(version) == {date(2025, 3, 10)}


def test_line_performance_is_written_from_aggregates_with_one_shuffle(spark, warehouse):
    raw_df = make_df(
        spark,
        "line_status",
        [reading("08:00", 1), reading("2025-03-01T08:00", 2), reading(None, 3)],
    )
    assert collect_rows(
        rebuild_mart(warehouse, LINE_PERFORMANCE, raw_df)
    ) == collect_rows(LINE_PERFORMANCE.build(raw_df))
    [nodes] = get_write_plan_nodes(spark, warehouse.path("marts"))
    assert nodes.count("Exchange") == 1


def test_small_station_name_backfill_does_not_shuffle_notices(spark, warehouse):
    import_history(
        warehouse,
        STATION_DISRUPTIONS,
        make_df(spark, "station_disruptions", [notice("08:00", "A", "")]),
    )
    names_df = make_df(
        spark, "station_names", [{"station_id": "A", "station_name": "Alder"}]
    )
    assert collect_rows(
        backfill_station_names(warehouse, names_df), "station_name"
    ) == ["Alder"]
    assert [
        nodes.count("Exchange")
        for nodes in get_write_plan_nodes(spark, warehouse.path("raw"))
    ] == [0, 0]


def test_landed_responses_are_compressed(spark, tmp_path):
    rows = [response(poll_id, status_document(*range(20))) for poll_id in range(200)]
    responses_df = make_df(spark, "status_responses", rows).coalesce(1)
    landing.land(responses_df, str(tmp_path))
    assert collect_rows(landing.read_landed(spark, str(tmp_path))) == collect_rows(
        responses_df
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("part-*"))
        < sum(len(row["body"]) for row in rows) / 5
    )


def test_landing_writes_all_responses_and_limits_records_per_file(spark, tmp_path):
    count = landing.RESPONSES_PER_FILE + 1
    responses_df = make_df(
        spark, "status_responses", [response(poll_id, []) for poll_id in range(count)]
    )
    landing.land(responses_df.coalesce(1), str(tmp_path))
    row_counts = [
        landing.read_landed(spark, str(file)).count()
        for file in tmp_path.glob("part-*")
    ]
    assert sorted(row_counts) == [1, landing.RESPONSES_PER_FILE]


def daily_readings(days):
    return [
        reading(None, 1),
        *(reading(at("08:00") - timedelta(days=age), 1) for age in range(days)),
    ]


def test_retention_writes_long_history_without_sorting(run_unsorted, tmp_path):
    result = run_unsorted(
        "apply_retention", "warehouse/raw", line_status=daily_readings(100)
    )
    assert (
        collect_rows(result, "rows_before", "rows_kept") == [(1, 0)] * 9 + [(1, 1)] * 92
    )
    write_dirs = (tmp_path / "warehouse/raw/line_status/data").iterdir()
    assert (
        max(len(list(write_dir.glob("ingested_date=*"))) for write_dir in write_dirs)
        == FILES_PER_TASK
    )


@pytest.mark.parametrize("cutoff, kept", [("08:30", ["09:00"]), ("09:30", [])])
def test_retention_does_not_shuffle_or_sort_cutoff_partition(
    sorting_session, tmp_path, cutoff, kept
):
    warehouse = Warehouse(sorting_session, str(tmp_path))
    readings_df = make_df(
        sorting_session, "line_status", [*daily_readings(2), reading("09:00", 1)]
    )
    import_history(warehouse, LINE_STATUS, readings_df)
    raw = warehouse.raw("line_status")
    apply_retention(raw, at(cutoff), days=0)
    assert collect_rows(raw.read(), "ingested_at") == [None, *map(at, kept)]
    assert raw.dates() == {None, *(at(ts).date() for ts in kept)}
    rewrites = get_write_plan_nodes(
        sorting_session, f"{raw.data_path}/write={raw.version}_"
    )
    assert [{"Exchange", "Sort"} & set(nodes) for nodes in rewrites] == [set()] * len(
        kept
    )


def test_arrivals_run_writes_history_without_sorting(run_unsorted):
    result = run_unsorted(
        "line_arrivals_run", "warehouse/raw", line_arrivals=predictions()
    )
    assert (
        collect_rows(result, "time_to_station_seconds")
        == [10] * 3 + [20] * 3 + [30] * 3
    )


def test_large_import_limits_rows_per_sort_when_concurrent_writers_are_disabled(
    sorting_session, tmp_path, monkeypatch
):
    monkeypatch.setattr("linepulse.plans.history.ROWS_PER_SORT", 10, raising=False)
    warehouse = Warehouse(sorting_session, str(tmp_path))
    export_df = make_df(
        sorting_session,
        "line_arrivals",
        [*predictions(), *(prediction("09:00", 5) for _ in range(41))],
    )
    import_history(warehouse, LINE_ARRIVALS, export_df.coalesce(1), required=())
    stored_df = warehouse.raw("line_arrivals").read()
    assert collect_rows(stored_df, *export_df.columns) == collect_rows(export_df)
    assert (
        max(
            collect_rows(
                stored_df.selectExpr("input_file_name() AS file")
                .groupBy("file")
                .count(),
                "count",
            )
        )
        == 10
    )


def test_raw_history_is_loaded_without_sorting(run_unsorted):
    result = run_unsorted(
        "raw_history_load",
        "warehouse/raw",
        line_arrivals=[*predictions(), prediction(None, None)],
    )
    assert collect_rows(result, "rows_loaded", "rows_set_aside") == [
        (3, 0),
        (3, 0),
        (3, 1),
    ]


def test_task_writing_every_partition_in_date_range_does_not_fall_back_to_sort(
    session, tmp_path
):
    # The fallback sort is not visible in the plan, so detect it by row order: it displaces a dated row
    # when it moves the null-date row to the front.
    warehouse = Warehouse(session, str(tmp_path))
    trailing_rows = [reading(ts, 2) for ts in ("08:00", "09:00", None)]
    readings_df = make_df(
        session, "line_status", [*daily_readings(FILES_PER_TASK - 1), *trailing_rows]
    )
    import_history(warehouse, LINE_STATUS, readings_df.coalesce(1))
    stored_df = (
        warehouse.raw("line_status")
        .read([date(2025, 3, 10)])
        .filter("status_severity = 2")
    )
    assert [row.id for row in stored_df.collect()] == [
        row["id"] for row in trailing_rows[:2]
    ]


def test_multi_write_append_is_atomic(spark, warehouse):
    days = [None, date(2025, 3, 1), date(2025, 3, 2), date(2025, 3, 3)]
    df = spark.createDataFrame(enumerate(days), "id int, day date")
    table = warehouse.mart("loaded", "day")
    failing_df = df.selectExpr("if(id < 3, id, raise_error('no good')) AS id", "day")
    with pytest.raises(Exception, match="no good"):
        table.append(failing_df, rebalance=False, cuts=days[2:])
    assert not warehouse.mart("loaded").exists
    table.append(df, rebalance=False, cuts=days[2:])
    assert (table.version, collect_rows(table.read())) == (1, list(enumerate(days)))


def test_predictions_are_split_into_replay_batches_without_sorting(run_unsorted):
    result = run_unsorted(
        "stream_arrival_board", "replay/waiting", line_arrivals=predictions()
    )
    assert collect_rows(result, "time_to_station", "ingested_at") == [(10, at("08:00"))]


@pytest.mark.parametrize("count, sizes", [(9, [3, 3, 3]), (1, [1]), (0, [0])])
def test_replay_does_not_sort_when_concurrent_writers_are_disabled(
    sorting_session, tmp_path, monkeypatch, count, sizes
):
    monkeypatch.setattr(
        "linepulse.sources.replay.scratch_path", lambda _, label: str(tmp_path / label)
    )
    rows = predictions()[:count]
    ReplaySource(
        sorting_session,
        write_exports(tmp_path / "exports", line_arrivals=rows),
        "line_arrivals",
    )
    batch_dirs = sorted((tmp_path / "replay/waiting").glob("delivery=*"))
    batches = [
        collect_rows(sorting_session.read.parquet(str(batch_dir)), "id")
        for batch_dir in batch_dirs
    ]
    assert (list(map(len, batches)), sum(batches, [])) == (
        sizes,
        [row["id"] for row in rows],
    )
    writes = get_write_plan_nodes(sorting_session, f"{tmp_path}/replay/waiting")
    assert [nodes.count("Sort") for nodes in writes] == [0] * len(sizes)
