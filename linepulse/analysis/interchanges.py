"""Disruption propagation between lines that share a station."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from linepulse.functions.clock import HOUR, bucket_index
from linepulse.functions.scores import DEFAULT_SCORING, Scoring
from linepulse.operators import timeline
from linepulse.operators.frames import union_all
from linepulse.operators.graph import connected_components
from linepulse.operators.joins import fan_out_join, lookup_join, with_group_totals
from linepulse.session import checkpoint

_HOURS_PER_WORD = 64

# Episodes are grouped by either station or main line; the unused key column is null.
_INTERCHANGE_KEY = ("station_id", "main_line")


def line_stops(predictions: DataFrame) -> DataFrame:
    """Return the distinct (line, station) pairs in the arrival predictions."""
    return (
        predictions.filter("line_id <> '' AND station_id <> ''")
        .select("line_id", "station_id")
        .distinct()
    )


def co_disruption(
    stops: DataFrame, readings: DataFrame, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Compute the lift of same-hour disruptions for each pair of lines that share a station.

    Each line's hours are packed into a bitmap in one row, so a pair is compared within a row, 64 hours at a time.
    """
    hour_bit = call_function(
        "shiftleft",
        lit(1).cast("long"),
        bucket_index("ingested_at", HOUR) % _HOURS_PER_WORD,
    )
    bitmap_words = readings.groupBy(
        "line_id", bucket_index("ingested_at", HOUR * _HOURS_PER_WORD).alias("word")
    ).agg(
        bit_or(hour_bit).alias("seen"),
        bit_or(when(scoring.is_disrupted(col("status_severity")), hour_bit)).alias(
            "disrupted"
        ),
    )
    bitmaps = bitmap_words.groupBy("line_id").agg(
        expr("map_from_entries(collect_list((word, (seen, disrupted))))")
    )
    bitmaps = checkpoint(bitmaps)
    pairs = checkpoint(_connected_line_pairs(checkpoint(stops)))
    pair_bitmaps = pairs
    for side, other in ("ab", "ba"):
        pair_bitmaps = lookup_join(
            pair_bitmaps,
            bitmaps.toDF(f"line_{side}", side),
            [f"line_{side}"],
            f"line_{other}",
        )
    masks = {
        "common_hours": "w.x.seen & w.y.seen",
        "a_hours": "w.x.disrupted & w.y.seen",
        "b_hours": "w.x.seen & w.y.disrupted",
        "both_hours": "w.x.disrupted & w.y.disrupted",
    }
    counts = (
        f"reduce(words, 0L, (n, w) -> n + nvl(bit_count({mask}), 0)) AS {name}"
        for name, mask in masks.items()
    )
    zipped_words = expr(
        "map_values(map_zip_with(a, b, (word, x, y) -> (x AS x, y AS y)))"
    )
    return (
        pair_bitmaps.withColumn("words", coalesce(zipped_words, array()))
        .selectExpr(*pairs.columns, *counts)
        .withColumn(
            "lift", expr("try_divide(both_hours * common_hours, a_hours * b_hours)")
        )
    )


def network_incidents(episodes: DataFrame, stops: DataFrame) -> DataFrame:
    """Group episodes into incidents: connected components of episodes that overlap on lines sharing a station.

    Each episode is labelled with its incident's origin (the earliest episode), episode count and line count.
    """
    spans = checkpoint(
        episodes.filter("line_id <> ''").select("line_id", "started_at", "last_seen_at")
    )
    # Assign node ids in time order so that an incident's lowest id is its origin.
    spans = checkpoint(
        spans.orderBy("started_at", "line_id").withColumn(
            "node", monotonically_increasing_id()
        )
    )
    edges = timeline.build_overlap_edges(
        _assign_interchange_groups(spans, stops),
        _INTERCHANGE_KEY,
        "started_at",
        "last_seen_at",
        "node",
    )
    with_components = spans.join(connected_components(edges), "node", "left")
    members = with_components.withColumn("incident", coalesce("component", "node"))
    incidents = with_group_totals(
        members,
        ["incident"],
        spread_by="node",
        origin_line="min_by(line_id, node)",
        origin_at="min(started_at)",
        incident_episodes="count(*)",
        incident_lines="count(DISTINCT line_id)",
    )
    return incidents.select(
        "line_id",
        "started_at",
        "origin_line",
        "origin_at",
        "incident_episodes",
        "incident_lines",
    )


def _connected_line_pairs(stops: DataFrame) -> DataFrame:
    """Return each pair of lines that share a station, with the number of shared stations.

    The output needs every pair, so the fan-out is unavoidable; pairs for hub stations are spread across tasks.
    """
    left, right = (
        stops.withColumnRenamed("line_id", name) for name in ("line_a", "line_b")
    )
    return (
        fan_out_join(left, right, ["station_id"], spread_by="line_a")
        .filter("line_a < line_b")
        .groupBy("line_a", "line_b")
        .agg(count("*").alias("shared_stations"))
    )


def _assign_interchange_groups(spans: DataFrame, stops: DataFrame) -> DataFrame:
    """Replicate spans into groups in which any two overlapping spans belong to the same incident.

    Grouping by station alone would be correct, but would replicate a trunk line's episodes to all its
    stations. Instead, each station's `main_line` (the line with the most stops) is excluded from the
    station's group and gets a single group of its own, which also receives its neighbouring lines' spans.
    """
    stop_counts = with_group_totals(
        stops, ["line_id"], spread_by="station_id", stops="count(*)"
    )
    with_main_line = with_group_totals(
        stop_counts,
        ["station_id"],
        spread_by="line_id",
        lines="count(*)",
        main_line="max_by(line_id, struct(stops, line_id))",
    )
    secondary_stops = checkpoint(with_main_line.filter("line_id <> main_line"))
    junctions = secondary_stops.filter("lines > 2").select("line_id", "station_id")
    station_spans = fan_out_join(
        spans, junctions, ["line_id"], spread_by="node"
    ).filter("station_id IS NOT NULL")
    neighbours = checkpoint(secondary_stops.select("line_id", "main_line").distinct())
    neighbour_spans = checkpoint(
        fan_out_join(spans, neighbours, ["line_id"], spread_by="node").filter(
            "main_line IS NOT NULL"
        )
    )
    main_lines = neighbours.selectExpr("main_line AS line_id", "main_line").distinct()
    main_spans = lookup_join(spans, main_lines, ["line_id"], spread_by="node").filter(
        "main_line IS NOT NULL"
    )

    # Neighbours may not share a station with each other. Clip each span to the end of the last main-line episode
    # it overlaps: any two that still overlap both overlap a main-line episode, which connects them anyway.
    matched = timeline.as_of(
        neighbour_spans,
        main_spans,
        ["main_line"],
        "last_seen_at",
        at="started_at",
        value="last_seen_at",
    )
    clipped = matched.filter("answer >= started_at").withColumn(
        "last_seen_at", least("last_seen_at", "answer")
    )
    return checkpoint(
        union_all([station_spans, main_spans, clipped]).select(
            *_INTERCHANGE_KEY, "started_at", "last_seen_at", "node"
        )
    )
