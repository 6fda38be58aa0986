"""K-means clustering of lines by their hour-of-day disruption profiles."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    max_by,
    sqrt,
    struct,
    when,
    zip_with,
)

from linepulse.analysis.line_patterns import severity_totals
from linepulse.functions.clock import utc_hour_of_day
from linepulse.functions.scores import DEFAULT_SCORING, Scoring
from linepulse.learning.clustering import best_kmeans
from linepulse.session import checkpoint

_HOURS = range(24)


def disruption_profiles(
    readings: DataFrame, min_readings: int = 96, scoring: Scoring = DEFAULT_SCORING
) -> DataFrame:
    """Build a `profile` of disruption rates by UTC hour of day for each line with at least `min_readings` readings."""
    hourly_df = severity_totals(
        readings, utc_hour_of_day("ingested_at").alias("hour"), scoring=scoring
    )
    shares = map_from_entries(
        collect_list(struct("hour", col("disrupted_readings") / col("readings")))
    )
    return (
        hourly_df.groupBy("line_id")
        .agg(F.sum("readings").alias("readings"), shares.alias("shares"))
        .filter(col("readings") >= min_readings)
        .selectExpr(
            "line_id",
            "transform(sequence(0, 23), hour -> coalesce(shares[hour], 0)) AS profile",
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add each line's `cluster_id` and its `distance` from the cluster centroid.

    No cluster is empty. Fewer than `num_clusters` are returned only if there are too few distinct profiles.
    """
    profiles = checkpoint(profiles)
    weighted_df = profiles.groupBy("profile").agg(count("*").alias("weight"))
    features_df = checkpoint(
        weighted_df.withColumn("features", array_to_vector(col("profile")))
    )
    sample_profiles = [
        row.profile for row in features_df.select("profile").take(num_clusters + 1)
    ]
    if len(sample_profiles) <= num_clusters:
        position = array_position(
            lit(sorted(sample_profiles)).cast("array<array<double>>"), col("profile")
        )
        return profiles.withColumns(
            {"cluster_id": (position - 1).cast("int"), "distance": lit(0.0)}
        )

    model = best_kmeans(features_df, num_clusters)
    assignments = model.transform(
        profiles.withColumn("features", array_to_vector(col("profile")))
    ).drop("features")
    return with_centroid_distance(fill_empty_clusters(assignments, num_clusters))


def with_centroid_distance(assignments: DataFrame) -> DataFrame:
    """Add each profile's Euclidean distance from its cluster centroid."""
    centroid = expr(f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})")
    centroids = assignments.groupBy("cluster_id").agg(centroid.alias("mean"))
    squared_diffs = zip_with("profile", "mean", lambda x, mean: (x - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there is only one centroid per cluster.
    return assignments.join(broadcast(centroids), "cluster_id").select(
        *assignments.columns, distance.alias("distance")
    )


def fill_empty_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Fill each cluster that k-means left empty with the profile farthest from its current centroid."""
    used_ids = {
        row.cluster_id for row in assignments.select("cluster_id").distinct().collect()
    }
    for empty_id in sorted(set(range(num_clusters)) - used_ids):
        outlier = (
            with_centroid_distance(assignments)
            .agg(max_by("profile", struct("distance", "profile")))
            .scalar()
        )
        new_cluster_id = when(col("profile") == outlier, empty_id).otherwise(
            col("cluster_id")
        )
        assignments = checkpoint(assignments.withColumn("cluster_id", new_cluster_id))
    return assignments
