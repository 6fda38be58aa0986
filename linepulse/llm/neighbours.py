"""Approximate nearest neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Leaves are packed into
shards of bounded size, and a large leaf may span several shards. Each query probes leaves in
best-bin-first order and is routed only to their shards. Scoring runs per query block and shard.

The number of leaves to probe is calibrated. An exhaustive search over a sample of the queries provides
the ground truth, and the probe count is increased until the sample reaches the target recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from linepulse.llm.batches import list_lengths, split_by_cost
from linepulse.llm.kmeans_tree import KMeansTree
from linepulse.operators.frames import figures
from linepulse.operators.joins import add_salt
from linepulse.session import materialize

SAMPLE_ROWS = 30_000
SHARD_ROWS = 4_096
QUERIES_PER_BLOCK = 2_048
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.95

_PROBE_GROWTH_FACTOR = 1.1
_PROBES_PER_BATCH = 200_000
# Well above the rounding error of a matrix product, so ties are not dropped before exact rescoring.
_SCORE_TOLERANCE = 1e-9
_CANDIDATE_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "leaf": pa.int32(),
    }
)


@dataclass(frozen=True)
class IndexLayout:
    """The tree and its leaf-to-shard mapping.

    Leaves occupy consecutive slots, one per vector, and the slots are range-partitioned into shards.
    """

    tree: KMeansTree
    leaf_rows: np.ndarray
    shard_rows: int

    @property
    def dimensions(self) -> int:
        return self.tree.centres.shape[1]

    @property
    def first_slots(self) -> np.ndarray:
        return np.cumsum(self.leaf_rows) - self.leaf_rows

    def leaves_to_visit(self, query: np.ndarray, visits: int, k: int) -> list[int]:
        """Return the top `visits` non-empty leaves, plus any needed to cover `k` rows besides the query itself."""
        leaves, row_count = [], 0
        for leaf in self.tree.best_bins_first(query):
            if len(leaves) >= visits and row_count > k:
                break
            if self.leaf_rows[leaf]:
                leaves.append(leaf)
                row_count += self.leaf_rows[leaf]
        return leaves


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index. `rows` holds every valid `vec_id` with its `vector`, `leaf` and `shard`."""

    layout: IndexLayout
    rows: DataFrame


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query and the resulting recall on the sampled queries."""

    visits: int
    recall: float


def build_index(
    embeddings: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    branching: int = 32,
    leaf_size: int = 48,
    shard_rows: int = SHARD_ROWS,
) -> VectorIndex:
    """Index the `embedding` of every `vec_id`, fitting the tree on at most `sample_rows` vectors.

    Rows are dropped if the id is null, or if the vector is null, is all zeros, has a null or non-finite
    component, or differs from the most common length. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    valid_df = materialize(_clean_embeddings(embeddings))
    num_vectors, dimensions = figures(
        valid_df, size="count(*)", dimensions="coalesce(mode(size(vector), true), 1)"
    )
    valid_df = valid_df.filter(F.size("vector") == dimensions)
    hash_bucket = pmod(xxhash64("vec_id"), lit(max(num_vectors, 1)))
    sample = (
        valid_df.filter(hash_bucket < sample_rows)
        .orderBy(hash_bucket, "vec_id")
        .limit(sample_rows)
        .toArrow()
    )
    tree = KMeansTree.fit(
        _l2_normalise(_to_scaled_matrix(sample["vector"].combine_chunks(), dimensions)),
        branching,
        leaf_size,
    )

    @arrow_udf("int")
    def assign_leaf(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_to_scaled_matrix(vectors, dimensions)))

    assigned_df = materialize(valid_df.withColumn("leaf", assign_leaf("vector")))
    leaf_rows = np.zeros(len(tree.centres), np.int64)
    for leaf, row_count in assigned_df.groupBy("leaf").count().collect():
        leaf_rows[leaf] = row_count
    layout = IndexLayout(
        tree,
        leaf_rows,
        min(shard_rows, num_vectors // spark.sparkContext.defaultParallelism + 1),
    )
    # One row per tree node, so the size of this broadcast table is bounded by the sample size.
    slots = pa.table(
        {
            "leaf": np.arange(len(leaf_rows)),
            "first_slot": layout.first_slots,
            "slots": leaf_rows,
        }
    )
    shard_expr = f"(first_slot + pmod(xxhash64(leaf, vec_id), slots)) DIV {layout.shard_rows} AS shard"
    with_slots_df = assigned_df.join(broadcast(spark.createDataFrame(slots)), "leaf")
    return VectorIndex(
        layout, with_slots_df.selectExpr("vec_id", "vector", "leaf", shard_expr)
    )


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    sample_queries: int = CALIBRATION_QUERIES,
) -> Calibration:
    """Increase the probe count until recall on `sample_queries` queries, minus its standard error, meets the target."""
    layout = index.layout
    num_leaves = max(int(np.count_nonzero(index.layout.leaf_rows)), 1)
    sample = materialize(
        _filter_valid_queries(index, queries)
        .orderBy(F.hash("vec_id"), "vec_id")
        .limit(sample_queries)
    )
    ground_truth = _search(index, sample, k, num_leaves, QUERIES_PER_BLOCK)
    true_leaves = dict(
        ground_truth.groupBy("query_id").agg(collect_list("leaf")).collect()
    )
    if not true_leaves:
        return Calibration(num_leaves, 1.0)

    sample_table = sample.toArrow()
    required_visits = []
    vectors = _l2_normalise(
        _to_scaled_matrix(sample_table["vector"].combine_chunks(), layout.dimensions)
    )
    for query_id, vector in zip(sample_table["vec_id"].to_pylist(), vectors):
        rank_by_leaf = {
            leaf: rank
            for rank, leaf in enumerate(
                layout.leaves_to_visit(vector, num_leaves, k), 1
            )
        }
        if query_id in true_leaves:
            required_visits.append(
                np.array([rank_by_leaf[leaf] for leaf in true_leaves[query_id]])
            )
    visits = 1
    while True:
        recalls = np.array(
            [np.mean(required <= visits) for required in required_visits]
        )
        if (
            visits >= num_leaves
            or recalls.mean() - recalls.std() / sqrt(len(recalls)) >= target_recall
        ):
            return Calibration(visits, float(recalls.mean()))
        visits = min(ceil(visits * _PROBE_GROWTH_FACTOR), num_leaves)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    visits: int,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find each query's `k` nearest neighbours by probing its top `visits` leaves.

    Returns `query_id`, `rank` (one-based), `vec_id` and `score`. The score is the double-precision cosine
    similarity of the input vectors, with ties broken by the smaller id. Self-matches are excluded, and all
    other rows are returned if there are at most `k`. Queries follow the same schema and validation rules as
    the indexed embeddings. An empty index returns no rows.
    """
    return _search(
        index,
        materialize(_filter_valid_queries(index, queries)),
        k,
        visits,
        queries_per_block,
    ).drop("leaf")


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    typed_df = embeddings.selectExpr(
        "vec_id::long AS vec_id", "embedding::array<double> AS vector"
    )
    is_valid_vector = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    )
    return (
        typed_df.filter(f"vec_id IS NOT NULL AND {is_valid_vector}")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _filter_valid_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    return _clean_embeddings(queries).filter(
        F.size("vector") == index.layout.dimensions
    )


def _search(
    index: VectorIndex, queries: DataFrame, k: int, visits: int, queries_per_block: int
) -> DataFrame:
    # Fix the partition count: probing and pairwise scoring dominate the cost, but Spark would partition by input size.
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_keys = ("shard", "_salt")
    probes = queries.repartition(num_partitions, "vec_id").mapInArrow(
        partial(_generate_probes, index.layout, visits, k),
        "query_id long, query array<double>, shard long, leaves array<int>",
    )
    # Salting splits each shard's queries into blocks and replicates the shard for each block.
    salted_dfs = add_salt(
        materialize(probes), index.rows, ["shard"], "query_id", queries_per_block
    )
    probe_groups, shard_groups = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in salted_dfs
    )
    candidates = probe_groups.cogroup(shard_groups).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k),
        "query_id long, vec_id long, score double, leaf int",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    ).filter(col("rank") <= k)


def _generate_probes(
    layout: IndexLayout, visits: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per query and target shard, listing the leaves to probe in that shard."""
    first_shards = layout.first_slots // layout.shard_rows
    last_shards = (layout.first_slots + layout.leaf_rows - 1) // layout.shard_rows
    shards_by_leaf = [
        range(first, last + 1) for first, last in zip(first_shards, last_shards)
    ]
    max_probes_per_query = visits + last_shards.max()
    for batch in batches:
        for queries in split_by_cost(
            batch, np.full(len(batch), max_probes_per_query), _PROBES_PER_BATCH
        ):
            leaves_by_probe: dict[tuple[int, int], list[int]] = {}
            for row, query in enumerate(
                _l2_normalise(_to_scaled_matrix(queries["vector"], layout.dimensions))
            ):
                for leaf in layout.leaves_to_visit(query, visits, k):
                    for shard in shards_by_leaf[leaf]:
                        leaves_by_probe.setdefault((row, shard), []).append(leaf)
            rows, shards = np.array(list(leaves_by_probe), np.int64).reshape(-1, 2).T
            leaves = pa.array(leaves_by_probe.values(), pa.list_(pa.int32()))
            columns = [*queries.take(rows).columns, pa.array(shards), leaves]
            yield pa.record_batch(
                columns, names=["query_id", "query", "shard", "leaves"]
            )


def _search_shard(probes: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(probes) or not len(shard):
        return _CANDIDATE_SCHEMA.empty_table()
    shard, dimensions = shard.sort_by("leaf"), len(shard["vector"][0])
    ids = shard["vec_id"].to_numpy()
    leaves = shard["leaf"].to_numpy()
    query_ids = probes["query_id"].to_numpy()
    vectors, queries = (
        _to_scaled_matrix(column.combine_chunks(), dimensions)
        for column in (shard["vector"], probes["query"])
    )
    approx_scores = _score_probed_leaves(
        _l2_normalise(queries),
        probes["leaves"].combine_chunks(),
        _l2_normalise(vectors),
        leaves,
    )
    approx_scores[query_ids[:, None] == ids] = -np.inf

    norms = np.linalg.norm(vectors, axis=1)
    results = []
    for query_id, query, query_norm, scores in zip(
        query_ids, queries, np.linalg.norm(queries, axis=1), approx_scores
    ):
        kth_best = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        candidates = np.flatnonzero(scores > kth_best - _SCORE_TOLERANCE)
        exact_scores = (vectors[candidates] * query).sum(axis=1) / (
            norms[candidates] * query_norm
        )
        top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
        results.append(
            (
                np.full(len(top_k), query_id),
                ids[candidates[top_k]],
                exact_scores[top_k],
                leaves[candidates[top_k]],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_CANDIDATE_SCHEMA
    )


def _score_probed_leaves(
    queries: np.ndarray, visits: pa.ListArray, vectors: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Return each query's dot products with the vectors in its probed leaves, and -inf elsewhere.

    `vectors` must be sorted by leaf.
    """
    scores = np.full((len(queries), len(vectors)), -np.inf)
    query_indices = np.repeat(np.arange(len(queries)), list_lengths(visits))
    probed_leaves = visits.flatten().to_numpy()
    for leaf, start, size in zip(
        *np.unique(leaves, return_index=True, return_counts=True)
    ):
        rows = query_indices[probed_leaves == leaf]
        scores[rows, start : start + size] = (
            queries[rows] @ vectors[start : start + size].T
        )
    return scores


def _to_scaled_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, each scaled by a power of two.

    Scaling preserves cosine similarity and avoids overflow and underflow when computing norms.
    """
    matrix = vectors.flatten().to_numpy().reshape(-1, dimensions)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
