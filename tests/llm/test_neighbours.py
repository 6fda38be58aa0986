"""Tests for approximate nearest neighbour search against a brute-force reference."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from linepulse.llm.corpus import read_table
from linepulse.llm.kmeans_tree import KMeansTree
from linepulse.llm.neighbours import build_index, calibrate, nearest_neighbours
from linepulse.llm.queries import nearest_embeddings
from tests.llm.support import collect_ordered, table, with_conflicting_columns
from tests.support import collect_rows


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(neighbours, vectors):
    """Return recall@5, asserting that scores are the true cosine similarities and that ranks follow the scores."""
    similarities = l2_normalize(vectors) @ l2_normalize(vectors).T
    hits = []
    np.fill_diagonal(similarities, -inf)
    for query_id, rank, vec_id, score in neighbours:
        assert score == pytest.approx(similarities[query_id, vec_id], abs=1e-14)
        hits.append(score >= np.sort(similarities[query_id])[-5] - 1e-14)
    assert neighbours == sorted(neighbours, key=lambda row: (row[0], -row[3], row[2]))
    return np.mean(hits)


def test_search_visits_each_leaf_once_starting_with_assigned_leaf():
    vectors = l2_normalize(np.random.default_rng(10).normal(size=(600, 5)))
    tree = KMeansTree.fit(vectors, branching=3, leaf_size=10)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert np.bincount(tree.leaves_of(vectors)).max() <= 10
    for vector, assigned_leaf in zip(vectors[:30], tree.leaves_of(vectors)):
        visited = list(tree.best_bins_first(vector))
        assert visited[0] == assigned_leaf and sorted(visited) == leaves


def test_query_recall_is_at_least_90_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = np.array(
        collect_ordered(
            read_table(spark, data_dir, "embeddings"), "embedding", "vec_id"
        )
    )
    result_with_metrics = nearest_embeddings(spark, data_dir)
    result = result_with_metrics.drop("leaf_visits", "calibrated_recall")
    neighbours = collect_rows(result)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert [row[:2] for row in neighbours] == [
        (query_id, rank)
        for query_id in range(0, len(vectors), 50)
        for rank in range(1, 6)
    ]
    assert (
        0.9
        <= compute_recall(neighbours, vectors)
        == pytest.approx(result_with_metrics.first().calibrated_recall)
    )


def test_calibration_generalises_and_hot_vector_is_spread_across_shards(spark):
    vectors = np.random.default_rng(11).normal(size=(3000, 6))
    vectors[::3] = vectors[0]
    embeddings = table(spark, vec_id=range(3000), embedding=vectors.tolist())
    index = build_index(
        embeddings, sample_rows=1500, branching=5, leaf_size=12, shard_rows=200
    )
    calibration = calibrate(index, embeddings, k=5, sample_queries=100)
    assert (
        calibration.recall >= 0.95
        and calibration.visits < np.count_nonzero(index.layout.leaf_rows) / 3
    )
    assert (
        max(collect_rows(index.rows.groupBy("shard").count(), "count")) < 300
        and index.rows.count() == 3000
    )

    queries = embeddings.filter("vec_id < 600")
    neighbours = collect_rows(
        nearest_neighbours(index, queries, 5, calibration.visits, queries_per_block=200)
    )
    assert len(neighbours) == 600 * 5 and compute_recall(neighbours, vectors) >= 0.9
    assert [vec_id for query_id, _, vec_id, _ in neighbours if query_id == 6] == [
        0,
        3,
        9,
        12,
        15,
    ]


def test_excludes_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [1e200, 1e200]),
        (2, [0, 3e-200]),
        (3, [0, 2]),
        (3, [0, 2]),
        (3, [5, 0]),
    ]
    invalid_rows = [
        (None, [1, 0]),
        *enumerate([None, [0, 0], [1, None], [nan, 1], [-inf, 1], [], [1]], start=4),
    ]
    ids, vectors = zip(*valid_rows, *invalid_rows)
    embeddings = with_conflicting_columns(
        table(spark, vec_id=ids, embedding=pa.array(vectors, pa.list_(pa.float64())))
    )
    neighbours = collect_rows(
        nearest_neighbours(
            build_index(embeddings, leaf_size=1), embeddings, k=5, visits=1
        )
    )
    assert len(neighbours) == 4 * 3
    assert neighbours[:3] == [
        (0, 1, 1, pytest.approx(0.5**0.5)),
        (0, 2, 2, 0.0),
        (0, 3, 3, 0.0),
    ]


def test_empty_table_has_no_neighbours(spark, typical, tmp_path):
    read_table(spark, typical, "embeddings").limit(0).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert nearest_embeddings(spark, str(tmp_path)).isEmpty()
