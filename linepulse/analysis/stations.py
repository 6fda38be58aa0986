"""Graph analysis of the station network inferred from arrival predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)

from linepulse.analysis.arrivals import NOTICE_TTL
from linepulse.operators.frames import collect_timestamp
from linepulse.operators.graph import connected_components, nearest_sources
from linepulse.operators.joins import with_group_totals
from linepulse.session import checkpoint


def station_links(
    predictions: DataFrame, horizon_seconds: int = 3600, support_denominator: int = 10
) -> DataFrame:
    """Infer each line's station-to-station links from the order of its vehicles' predicted arrivals.

    A missing prediction looks like a skipped stop, so a link is kept only if it accounts for at least
    1 / `support_denominator` of the outgoing observations for its station and line.
    """
    trip_key = ["ingested_at", "line_id", "vehicle_id"]
    trip_window = Window.partitionBy(*trip_key).orderBy("due_in", "from_station")
    has_ids = (
        (col("line_id") != "") & (col("station_id") != "") & (col("vehicle_id") != "")
    )
    candidate_links = (
        predictions.filter(
            has_ids & (col("time_to_station_seconds") <= horizon_seconds)
        )
        .groupBy(*trip_key, col("station_id").alias("from_station"))
        .agg(F.min("time_to_station_seconds").alias("due_in"))
        .withColumns(
            {
                "to_station": lead("from_station").over(trip_window),
                "then": lead("due_in").over(trip_window),
            }
        )
        .filter(col("to_station").isNotNull())
        .groupBy("line_id", "from_station", "to_station")
        .agg(
            count("*").alias("observations"),
            (F.sum(col("then") - col("due_in")) / count("*")).alias("avg_run_seconds"),
        )
    )
    return (
        candidate_links.withColumn(
            "leaving",
            F.sum("observations").over(Window.partitionBy("line_id", "from_station")),
        )
        .filter(col("observations") * support_denominator >= col("leaving"))
        .drop("leaving")
    )


def networks(links: DataFrame, staged_disruptions: DataFrame) -> DataFrame:
    """Label each linked station with its connected component's id (lowest station id), size and notice count."""
    notice_counts = staged_disruptions.groupBy("station_id").agg(
        count("*").alias("notices")
    )
    components = connected_components(_edges(links)).withColumnRenamed(
        "node", "station_id"
    )
    agg_exprs = {
        "network_id": "min(station_id)",
        "network_stations": "count(*)",
        "network_disruptions": "coalesce(sum(notices), 0)",
    }
    joined = components.join(notice_counts, "station_id", "left")
    return with_group_totals(
        joined, ["component"], spread_by="station_id", **agg_exprs
    ).select("station_id", *agg_exprs)


def currently_disrupted_stations(
    notices: DataFrame, ttl: int = NOTICE_TTL
) -> DataFrame:
    """Return stations with a notice within `ttl` of the latest notice in the dataset."""
    latest = lit(collect_timestamp(notices, F.max("ingested_at"))).cast("timestamp")
    active_notices = notices.filter(
        col("ingested_at") >= timestamp_micros(unix_micros(latest) - ttl)
    )
    return active_notices.select("station_id").distinct()


def disruption_reach(links: DataFrame, disrupted_stations: DataFrame) -> DataFrame:
    """Find each linked station's nearest disrupted station and its distance in stops; null if none is reachable."""
    edges = checkpoint(_edges(links))
    stations = edges.select(explode(array("a", "b")).alias("node")).distinct()
    nearest = nearest_sources(edges, disrupted_stations.toDF("node"))
    return stations.join(nearest, "node", "left").toDF(
        "station_id", "stops_away", "nearest_disrupted"
    )


def _edges(links: DataFrame) -> DataFrame:
    endpoint_cols = ["from_station", "to_station"]
    return links.select(
        least(*endpoint_cols).alias("a"), greatest(*endpoint_cols).alias("b")
    )
