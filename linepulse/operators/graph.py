"""Connected components and nearest sources in undirected graphs, given as edges between `a` and `b`.

Transit graphs have a large diameter, so one Spark job per hop would take hundreds of jobs. Both
operators therefore contract the graph first, in a number of passes logarithmic in its size.
Every step is an aggregation or a skew-resistant join, and every pass is materialised to shared storage.
"""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, struct, xxhash64

from linepulse.operators.frames import figures, union_all
from linepulse.operators.joins import lookup_join
from linepulse.session import scratch_path, materialize

log = logging.getLogger(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` in `edges` with its `component`, which is identified by one of its nodes.

    Each pass relabels every node to the one with the lowest seeded hash within two hops. That removes a constant
    fraction of the nodes regardless of topology, and contracts a star or a clique in a single pass
    (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via local contractions", 2018).
    """
    edges = materialize(edges.select("a", "b"))
    label_mappings = []
    for iteration in count():
        log.debug("contracting the graph, pass %d", iteration + 1)
        label_mappings.append(_min_label_within_two_hops(edges, iteration))
        edges = materialize(_contract_edges(edges, label_mappings[-1]))
        if edges.isEmpty():
            break

    components = label_mappings.pop()
    for labels in reversed(label_mappings):
        resolved = lookup_join(
            labels, components.toDF("merged", "component"), ["merged"], spread_by="node"
        )
        components = materialize(
            resolved.select("node", coalesce("component", "merged").alias("merged"))
        )
    return components.toDF("node", "component")


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest `source` and its distance in `hops` for every `node` that can reach one of the `sources`.

    Ties are broken by the smallest source id. Chains of degree-2 nodes are traversed in one
    step, so the search takes one pass per junction on a shortest path, regardless of the path's length.
    """
    sources = materialize(sources.select("node").distinct())
    routes = _routes_to_junctions(
        materialize(_symmetrize_edges(edges).filter("a <> b").distinct()), sources
    )
    junctions = _propagate_sources(sources, routes.filter("from_junction"))
    return _select_nearest_source(
        junctions.union(
            _candidate_sources(routes.filter("NOT from_junction"), junctions)
        )
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")


def _min_label_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    def select_min_label(candidates: DataFrame) -> DataFrame:
        label_hash = xxhash64("merged", lit(seed))
        return materialize(
            candidates.groupBy(col("a").alias("node")).agg(
                min_by("merged", label_hash).alias("merged")
            )
        )

    adjacency = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (a, b)")
    one_hop_labels = select_min_label(adjacency.withColumnRenamed("b", "merged"))
    return select_min_label(
        lookup_join(adjacency, one_hop_labels.toDF("b", "merged"), ["b"], spread_by="a")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its label, dropping self-loops and duplicate edges."""
    for endpoint, other in ("ab", "ba"):
        edges = lookup_join(
            edges,
            labels.toDF(endpoint, f"merged_{endpoint}"),
            [endpoint],
            spread_by=other,
        )
    contracted = edges.selectExpr(
        "least(merged_a, merged_b) AS a", "greatest(merged_a, merged_b) AS b"
    )
    return contracted.filter("a <> b").distinct()


def _routes_to_junctions(arcs: DataFrame, sources: DataFrame) -> DataFrame:
    """For each outgoing arc of each `node`, find the first junction reached (`end`) and its distance in `hops`.

    A junction is a source, or a node whose degree is not 2. Pointer jumping extends each incomplete route with
    the route continuing from its end, which doubles its length. Cycles without a junction produce no routes.
    """
    non_chain_nodes = arcs.groupBy("a").count().filter("count <> 2").select("a")
    junctions = materialize(
        non_chain_nodes.union(sources).distinct().withColumn("is_junction", lit(True))
    )
    for endpoint, other in ("ab", "ba"):
        arcs = lookup_join(
            arcs,
            junctions.toDF(endpoint, f"{endpoint}_is_junction"),
            [endpoint],
            spread_by=other,
        )
    one_hop_routes = arcs.selectExpr(
        "a AS node",
        "b AS first",
        "a_is_junction IS TRUE AS from_junction",
        "a AS last",
        "b AS end",
        "1 AS hops",
        "b_is_junction IS TRUE AS arrived",
    )
    routes = materialize(one_hop_routes)
    completed = []
    while all(
        figures(routes, arrived="count_if(arrived)", under_way="count_if(NOT arrived)")
    ):
        log.debug("doubling routes along chains, pass %d", len(completed) + 1)
        next_routes = (
            union_all([routes, *completed])
            .filter("NOT from_junction")
            .selectExpr("struct(*) AS onward")
        )
        # A node within a chain has exactly two outgoing routes, so this join has no hot keys.
        joined = routes.filter("NOT arrived").join(
            next_routes, expr("onward.node = end AND onward.first <> last")
        )
        completed.append(routes.filter("arrived"))
        updated_columns = (
            "onward.last",
            "onward.end",
            "hops + onward.hops AS hops",
            "onward.arrived",
        )
        routes = materialize(
            joined.selectExpr("node", "first", "from_junction", *updated_columns)
        )
    return materialize(
        union_all([routes.filter("arrived"), *completed]).select(
            "node", "from_junction", "end", "hops"
        )
    )


def _propagate_sources(sources: DataFrame, routes: DataFrame) -> DataFrame:
    """Find the nearest source of each junction. Each pass expands only the junctions updated in the previous one."""
    frontier = sources.selectExpr("node", "0 AS hops", "node AS source")
    scratch_dir = scratch_path(sources.sparkSession, "reach")
    reader = sources.sparkSession.read.schema(frontier.schema)
    for iteration in count():
        frontier.write.parquet(f"{scratch_dir}/{iteration}")
        frontier = reader.parquet(f"{scratch_dir}/{iteration}")
        visited = reader.parquet(f"{scratch_dir}/*")
        if frontier.isEmpty():
            return materialize(_select_nearest_source(visited))
        log.debug("expanding the frontier, pass %d", iteration + 1)
        no_improvement = expr(
            "known.node = node AND (known.hops, known.source) <= (hops, source)"
        )
        frontier = _select_nearest_source(_candidate_sources(routes, frontier)).join(
            visited.selectExpr("struct(*) AS known"), no_improvement, "anti"
        )


def _candidate_sources(routes: DataFrame, visited: DataFrame) -> DataFrame:
    """Return the sources each node can reach via a `visited` junction, with the total hops."""
    joined = lookup_join(
        routes, visited.toDF("end", "beyond", "source"), ["end"], spread_by="node"
    )
    return joined.filter("beyond IS NOT NULL").selectExpr(
        "node", "hops + beyond AS hops", "source"
    )


def _select_nearest_source(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy("node")
        .agg(F.min(struct("hops", "source")).alias("nearest"))
        .select("node", "nearest.*")
    )
