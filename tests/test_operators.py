"""Compare generic operators with brute-force results, using low thresholds to force every split and extra pass."""

from collections import defaultdict
from datetime import timedelta
from itertools import combinations, pairwise
from random import Random
from statistics import fmean, stdev

import pytest
from pyspark.sql.functions import desc

from linepulse.operators.graph import connected_components, nearest_sources
from linepulse.operators.joins import (
    lookup_join,
    latest_rows_per_key,
    add_salt,
    salted_join,
)
from linepulse.operators.ranking import with_position, with_rank
from linepulse.operators.timeline import build_overlap_edges
from linepulse.operators.trailing import with_trailing_moments
from tests.support import at, explain_plan, collect_rows


def hops_from(start, edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def reference_components(edges):
    return {frozenset(hops_from(node, edges)) for edge in edges for node in edge}


@pytest.fixture
def hot_facts(spark):
    """Return skewed fact rows: a third share one hot key and a ninth have a null key."""
    return spark.range(900).selectExpr(
        "id", "CASE WHEN id < 300 THEN 0 WHEN id < 800 THEN id END AS key"
    )


def test_connected_components_of_long_chain_star_and_disjoint_pairs(spark):
    nodes = [f"s{i}" for i in range(500)]
    Random(1).shuffle(nodes)
    star_edges = [(nodes[300], leaf) for leaf in nodes[301:450]]
    edges = [*pairwise(nodes[:300]), *star_edges, *zip(nodes[450:475], nodes[475:])]
    components = defaultdict(set)
    for node, component in collect_rows(
        connected_components(spark.createDataFrame(edges * 2, "a string, b string"))
    ):
        components[component].add(node)
    assert set(map(frozenset, components.values())) == reference_components(edges)
    assert all(component in members for component, members in components.items())


def test_nearest_sources_has_no_hop_limit_and_breaks_ties_by_lowest_source(spark):
    chain = [f"s{i:03d}" for i in range(300)]
    edges = [
        *pairwise(chain),
        ("s020", "s150"),
        ("x", "y"),
        *(("s005", f"spoke{i}") for i in range(40)),
    ]
    cycles = [
        [f"{prefix}{i % 9}" for i in range(10)] for prefix in ("ring", "lonely_ring")
    ]
    edges += [
        *pairwise(cycles[0]),
        *pairwise(cycles[1]),
        *pairwise(["s299", "loop1", "loop2", "s299", "s299"]),
    ]
    sources = ["s010", "s000", "s060", "s060", "ring3", "on_no_edge"]
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in hops_from(source, edges).items():
            candidates_by_node[node].append((hops, source))

    sources_df = spark.createDataFrame(zip(sources), "node string")
    result_df = nearest_sources(
        spark.createDataFrame(edges, "a string, b string"), sources_df
    )
    assert collect_rows(result_df) == sorted(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


def test_overlap_edges_yield_same_components_as_all_overlapping_pairs(spark):
    rng = Random(2)
    starts = [
        at("00:00") + timedelta(minutes=10 * rng.randrange(600)) for _ in range(150)
    ]
    intervals = [
        (
            rng.choice("ab"),
            start,
            start + timedelta(minutes=rng.choice([0, 10, 20, 200])),
            interval_id,
        )
        for interval_id, start in enumerate(starts)
    ]
    pairs = [
        (a[3], b[3])
        for a, b in combinations(intervals, 2)
        if a[0] == b[0] and a[1] <= b[2] and b[1] <= a[2]
    ]

    df = spark.createDataFrame(
        intervals, "key string, since timestamp, until timestamp, name long"
    )
    edges = collect_rows(build_overlap_edges(df, ["key"], "since", "until", "name"))
    assert reference_components(edges) == reference_components(pairs)
    assert len(edges) < min(len(intervals), len(pairs))


def test_trailing_moments_match_sliding_window_even_after_outlier(spark):
    rng = Random(4)
    values = {
        step: rng.choice([0.1, 0.1, 0.1, 0.3])
        for step in rng.sample(range(-100, 100), 120)
    } | {0: 2e9}
    df = spark.createDataFrame(
        [("key", *item) for item in values.items()],
        "key string, step long, value double",
    )
    result_df = with_trailing_moments(df, ["key"], "step", "value", 5)
    for step, *moments in collect_rows(result_df.select("step", "moments.*")):
        window = [
            values[prev_step]
            for prev_step in range(step - 5, step)
            if prev_step in values
        ]
        expected = [
            len(window),
            fmean(window) if window else None,
            stdev(window) if len(set(window)) > 1 else None,
        ]
        assert moments == [
            value and pytest.approx(value, rel=1e-12) for value in expected
        ]


def test_salted_join_matches_plain_left_join(spark, hot_facts):
    lookup_df = spark.range(0, 1000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(
        hot_facts, lookup_df, ["key"], spread_by="id", rows_per_task=30
    )
    assert collect_rows(joined_df) == collect_rows(
        hot_facts.join(lookup_df, "key", "left")
    )


def test_salting_splits_hot_and_null_keys_and_replicates_only_hot_lookup_row(
    spark, hot_facts
):
    salted_df, replicated_df = add_salt(
        hot_facts,
        spark.range(1000).toDF("key"),
        ["key"],
        spread_by="id",
        rows_per_piece=30,
    )
    assert max(collect_rows(salted_df.groupBy("key", "_salt").count(), "count")) < 60
    assert replicated_df.count() == 1000 + 9


def test_salting_splits_all_hot_keys_when_key_list_exceeds_broadcast_limit(spark):
    facts_df = spark.range(120_000).selectExpr("id", "id % 12000 AS key")
    lookup_df = spark.range(12_000).toDF("key")
    salted_df, replicated_df = add_salt(
        facts_df, lookup_df, ["key"], spread_by="id", rows_per_piece=5, max_bytes=1000
    )
    assert replicated_df.count() == 2 * 12_000
    assert salted_df.join(replicated_df, ["key", "_salt"]).count() == 120_000
    assert salted_df.select("key", "_salt").distinct().count() > 23_900
    assert sorted(salted_df.columns) == ["_salt", "id", "key"]


def test_lookup_is_broadcast_only_within_size_limit(spark, hot_facts):
    lookup_df = spark.createDataFrame([(0, "x" * 1000)], "key long, text string")
    broadcast_df, salted_df = (
        lookup_join(hot_facts, lookup_df, ["key"], "id", max_bytes)
        for max_bytes in (2000, 1000)
    )
    assert "BroadcastHashJoin" in explain_plan(
        broadcast_df
    ) and "SortMergeJoin" not in explain_plan(broadcast_df)
    assert "SortMergeJoin" in explain_plan(salted_df)
    assert collect_rows(broadcast_df) == collect_rows(salted_df)


def test_lookup_size_estimate_includes_nested_values(spark, hot_facts):
    lookup_df = spark.range(1).selectExpr("id AS key", "sequence(1, 1000) AS numbers")
    broadcast_df, salted_df = (
        lookup_join(hot_facts, lookup_df, ["key"], "id", max_bytes)
        for max_bytes in (50_000, 2000)
    )
    assert "_salt" not in explain_plan(broadcast_df) and "_salt" in explain_plan(
        salted_df
    )


def test_latest_rows_per_key_keeps_ties_and_keys_with_only_null_timestamps(spark):
    values = [(1, "a", 1), (2, "a", 2), (3, "a", 2), (4, "a", None), (5, "b", None)]
    df = spark.createDataFrame(values, "id int, k string, t int")
    assert collect_rows(latest_rows_per_key(df, ["k"], "t", spread_by="id"), "id") == [
        2,
        3,
        5,
    ]


def test_ties_share_a_rank_and_leave_a_gap(spark):
    totals_df = spark.createDataFrame([(9,), (9,), (4,)], "total long")
    assert collect_rows(with_rank(totals_df, "rank", "total")) == [
        (4, 3),
        (9, 1),
        (9, 1),
    ]
    assert collect_rows(with_rank(totals_df, "rank", "total", highest_first=False)) == [
        (4, 1),
        (9, 2),
        (9, 2),
    ]


def test_positions_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_position(
        session.range(5000).repartition(7), "position", [desc("id")]
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_rows(numbered_df) == [(i, 5000 - i) for i in range(5000)]
