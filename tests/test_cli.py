"""End-to-end CLI tests covering the warehouse lifecycle."""

from pathlib import Path

import pytest

from linepulse.cli import main
from linepulse.feeds.registry import FEEDS
from linepulse.queries import QUERIES
from linepulse.sources.exports import read_export
from linepulse.sources.landing import land
from linepulse.sources.replay import land_exports
from tests.support import (
    assert_same_rows,
    make_df,
    response,
    collect_rows,
    run_reference_sql,
    status_document,
)


@pytest.fixture
def exports(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def cli(spark, warehouse):
    return lambda *args: main([*args, "--warehouse", warehouse.root], spark)


def test_end_to_end_ingestion_dashboard_and_maintenance(
    spark, warehouse, cli, exports, tmp_path, capsys
):
    landing_dir = land_exports(spark, exports, FEEDS)
    assert cli("check") == 0
    assert cli("import", "--exports", exports) == 0
    assert cli("run", "--landing", landing_dir, "--lists", exports) == 1
    assert (
        cli("stream", "--landing", landing_dir, "--feed", "bus_arrivals", "--drain")
        == 0
    )
    assert cli("compact") == 0

    assert (
        cli(
            "sql",
            "SELECT * FROM marts.mart_line_performance",
            "--output",
            f"{tmp_path}/selected",
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/selected"),
        run_reference_sql("line_status_run", exports),
    )
    assert (
        spark.table("staging.stg_bus_arrivals").count()
        == run_reference_sql("staged_bus_history", exports).num_rows
    )

    assert cli("check") == 1
    assert (
        cli("validate", "--feed", "line_status", "--as-of", "2025-04-04T19:35+01:00")
        == 0
    )
    assert cli("validate", "--feed", "line_status", "--as-of", "2030-01-01") == 1
    assert (
        spark.table("ledger.line_status").filter("rejected_for IS NOT NULL").count() > 0
    )
    assert cli("freshness", "--as-of", "2030-01-01") == 1
    assert cli("backfill-names", "--lists", exports) == 0
    assert cli("publish") == 0
    assert cli("reprocess", "without_faulty_readings") == 0
    lookups_path = f"{exports}/status_lookups.parquet"
    assert (
        cli(
            "analyse",
            "status_as_of",
            "--questions",
            lookups_path,
            "--output",
            f"{tmp_path}/answers",
        )
        == 0
    )
    actual = collect_rows(
        spark.read.parquet(f"{tmp_path}/answers"), "lookup_id", "status_severity"
    )
    assert actual == collect_rows(
        run_reference_sql("stored_history_audit", exports), "lookup_id", "new_severity"
    )

    assert cli("expire", "--as-of", "2030-01-01", "--days", "30") == 0
    assert cli("rebuild", "--select", "marts", "--plain") == 0
    assert cli("dashboard") == 0
    null_date_count = warehouse.raw("line_status").read([None]).count()
    assert collect_rows(warehouse.panel("headline").read(), "status_rows") == [
        null_date_count
    ]

    capsys.readouterr()
    assert cli("retired") == 0
    assert "ingested_date=2025-04-04" in capsys.readouterr().out


def test_run_succeeds_only_with_new_valid_polls_and_passing_checks(
    spark, warehouse, cli, tmp_path
):
    def land_and_run(*responses):
        land(
            make_df(spark, "status_responses", responses),
            f"{tmp_path}/landing/line_status",
        )
        return cli("run", "--landing", f"{tmp_path}/landing", "--feed", "line_status")

    polls = [
        response(poll_id, status_document(severity))
        for poll_id, severity in enumerate([3, None, 99, 4])
    ]
    assert [
        land_and_run(polls[0]),
        land_and_run(polls[0]),
        *map(land_and_run, polls[1:]),
    ] == [0, 1, 1, 1, 1]
    assert collect_rows(
        warehouse.runs("line_status").read(),
        "run_number",
        "outcome",
        "rows_inserted",
        "history_rows",
    ) == [
        (1, "success", 1, 1),
        (2, "no_polls", 0, 1),
        (3, "ingest_failed", 0, 1),
        (4, "validation_failed", 1, 2),
        (5, "checks_failed", 1, 3),
    ]


def test_live_drain_builds_table_from_raw_rows_directory(
    spark, warehouse, cli, exports, tmp_path
):
    read_export(spark, exports, "line_arrivals").write.parquet(
        f"{tmp_path}/rows/line_arrivals"
    )
    assert cli("live", "arrival-board", "--rows", f"{tmp_path}/rows", "--drain") == 0
    assert_same_rows(
        warehouse.mart("arrival_board").read(),
        run_reference_sql("stream_arrival_board", exports),
    )


def test_run_exits_when_required_lists_option_is_missing(cli, tmp_path):
    with pytest.raises(SystemExit, match="--lists.*station_names"):
        cli("run", "--landing", str(tmp_path))


def test_query_command_writes_full_result(spark, exports, tmp_path):
    assert (
        main(
            [
                "query",
                "raw_volume_by_hour",
                "--exports",
                exports,
                "--output",
                f"{tmp_path}/volume",
            ],
            spark,
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/volume"),
        run_reference_sql("raw_volume_by_hour", exports),
    )


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in guide] == []
