"""Tests for as-of lookups on stored history: shuffle volume and incremental recomputation after a load."""

from unittest.mock import patch

from linepulse.analysis import line_history
from linepulse.feeds.registry import LINE_STATUS
from linepulse.models.staging import dated_readings
from linepulse.plans import audit
from linepulse.plans.history import import_history
from linepulse.session import checkpoint
from tests.support import at, make_df, reading, collect_rows


def make_lookups(spark, *lookups):
    rows = [
        {"lookup_id": lookup_id, "line_id": line, "asked_at": at(ts)}
        for lookup_id, line, ts in lookups
    ]
    return make_df(spark, "status_lookups", rows)


def measure_shuffle_bytes(spark, action):
    def get_total_shuffle_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    result = action()
    return get_total_shuffle_bytes() - bytes_before, result


def test_readings_for_dates_without_lookups_are_not_shuffled(spark):
    session, row_count = spark.newSession(), 100_000
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    per_minute_df = session.range(row_count).selectExpr(
        "'red' AS line_id",
        "int(id % 20) AS status_severity",
        "timestamp_seconds(id * 60) AS ingested_at",
    )
    readings_df = per_minute_df.selectExpr(
        "*", "1L AS id", "'' AS status_description", "'' AS disruption_reason"
    )
    lookups_df = make_lookups(
        session,
        (1, "red", "1970-01-05T00:07:30"),
        (2, "red", "08:00"),
        (3, "red", "1969-12-31T23:00"),
    )
    shuffle_bytes, result_df = measure_shuffle_bytes(
        spark, lambda: line_history.status_as_of(lookups_df, readings_df)
    )
    assert collect_rows(result_df, "lookup_id", "status_severity") == [
        (1, 7),
        (2, 19),
        (3, None),
    ]
    assert 0 < shuffle_bytes < 2 * row_count


def test_omitting_text_columns_leaves_other_columns_unchanged(spark):
    duplicate = reading("08:00", 9, reason="Signals")
    raw_rows = [
        duplicate,
        duplicate,
        reading("08:00", 2),
        reading("08:30", None),
        reading(None, 1),
        reading("08:00", 1, None),
    ]
    readings_df = dated_readings(make_df(spark, "line_status", raw_rows))
    lookups_df = make_lookups(
        spark, (1, " RED", "09:00"), (2, None, "09:00"), (3, "red", None)
    )
    result_df = line_history.status_as_of(
        lookups_df,
        readings_df.select("line_id", "ingested_at", "status_severity"),
        False,
    )
    assert collect_rows(result_df) == [
        (1, "red", at("09:00"), at("08:00"), 3, 9),
        (2, None, at("09:00"), None, 0, None),
        (3, "red", None, None, 0, None),
    ]


def test_recomputes_only_lookups_that_depend_on_changed_dates(spark, warehouse):
    def import_readings(*readings):
        import_history(
            warehouse, LINE_STATUS, make_df(spark, "line_status", readings), required=()
        )
        return warehouse.raw("line_status").version

    timestamps = [
        "2025-03-02T08:00",
        "2025-03-05T07:00",
        "2025-03-07T08:00",
        "09:00",
        None,
    ]
    red_lookups = [(lookup_id, "red", ts) for lookup_id, ts in enumerate(timestamps)]
    lookups_df = make_lookups(
        spark,
        *red_lookups,
        red_lookups[2],
        (5, "blue", "09:00"),
        (6, None, "2025-03-01T08:00"),
    )
    version = import_readings(reading("2025-03-01T08:00", 1), reading("08:00", 2))
    before_df = checkpoint(audit.analyse(warehouse, questions=lookups_df))
    assert collect_rows(
        audit.recompute_status_lookups(warehouse, before_df, version)
    ) == collect_rows(before_df)

    import_readings(
        reading("2025-03-05T08:00", 9),
        reading("2025-03-05T08:00", 8, "blue"),
        reading(None, 7),
    )
    with patch.object(audit, "analyse", wraps=audit.analyse) as analyse_spy:
        after_df = audit.recompute_status_lookups(warehouse, before_df, version)
    assert collect_rows(analyse_spy.call_args.args[2], "lookup_id") == [1, 2, 2, 5]
    assert collect_rows(after_df) == collect_rows(
        audit.analyse(warehouse, questions=lookups_df)
    )
    assert set(
        collect_rows(
            audit.compare_lookup_results(before_df, after_df).filter("revised"),
            "lookup_id",
        )
    ) == {2, 5}
