"""Entry points for running the analyses on a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from linepulse.analysis import (
    arrivals,
    interchanges,
    line_history,
    line_patterns,
    stations,
    summaries,
)
from linepulse.models.inputs import read_notices, read_predictions, read_readings
from linepulse.models.queries import stg_station_disruptions
from linepulse.sources.exports import Tables, read_export
from linepulse.sources.warehouse import Warehouse


def status_as_of(
    spark: SparkSession, data_dir: Tables, with_texts: bool = True
) -> DataFrame:
    """Return the point-in-time line status for each audit lookup."""
    return line_history.status_as_of(
        read_export(spark, data_dir, "status_lookups"),
        read_readings(spark, data_dir),
        with_texts,
    )


def line_disruption_episodes(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return each line's disruption episodes with start time, recovery time and peak severity."""
    return line_history.disruption_episodes(read_readings(spark, data_dir))


def line_availability(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute daily availability per line, weighted by duration rather than reading count."""
    return line_history.daily_availability(read_readings(spark, data_dir))


def service_status_transitions(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Count each line's service band transitions between consecutive hours."""
    return line_patterns.band_transitions(read_readings(spark, data_dir))


def rolling_line_health(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute each line's rolling seven-day health score and daily rank."""
    return line_patterns.rolling_health(read_readings(spark, data_dir))


def severity_by_local_hour(
    spark: SparkSession, data_dir: Tables, zone: str = line_patterns.LOCAL_ZONE
) -> DataFrame:
    """Aggregate each line's severity by local weekday and hour."""
    return line_patterns.by_local_hour(read_readings(spark, data_dir), zone)


def severity_anomalies(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Find hours in which a line's severity was far above its trailing seven-day baseline."""
    return line_patterns.anomalies(read_readings(spark, data_dir))


def disruption_rollup(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Aggregate disrupted readings by line, week and category, with all subtotals."""
    return line_patterns.disruption_rollup(read_readings(spark, data_dir))


def waits_by_line_status(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Aggregate each line's predicted wait times by state (disrupted, normal or unknown)."""
    return arrivals.waits_by_line_state(
        read_predictions(spark, data_dir), read_readings(spark, data_dir)
    )


def arrivals_at_disrupted_stations(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Count predicted arrivals at stations with an active notice, per line and day."""
    return arrivals.exposure_to_notices(
        read_predictions(spark, data_dir), read_notices(spark, data_dir)
    )


def platform_headways(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute predicted headways and vehicle bunching counts per platform."""
    return arrivals.platform_headways(read_predictions(spark, data_dir))


def prediction_slip(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute the change in a vehicle's expected arrival time at a station between consecutive polls."""
    return arrivals.prediction_slip(read_predictions(spark, data_dir))


def station_links(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Infer each line's station-to-station links from the order of predicted arrivals."""
    return stations.station_links(read_predictions(spark, data_dir))


def station_network_components(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Find the connected components of the station graph and count the disruptions in each."""
    return stations.networks(
        station_links(spark, data_dir), stg_station_disruptions(spark, data_dir)
    )


def disruption_reach(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute the distance in stops from each station to the nearest currently disrupted station."""
    disrupted = stations.currently_disrupted_stations(read_notices(spark, data_dir))
    return stations.disruption_reach(station_links(spark, data_dir), disrupted)


def line_co_disruption(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Compute the lift of same-hour disruptions for each pair of lines that share a station."""
    stops = interchanges.line_stops(read_predictions(spark, data_dir))
    return interchanges.co_disruption(stops, read_readings(spark, data_dir))


def network_incidents(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Group overlapping disruption episodes on connected lines into incidents."""
    stops = interchanges.line_stops(read_predictions(spark, data_dir))
    return interchanges.network_incidents(
        line_disruption_episodes(spark, data_dir), stops
    )


def wait_quantiles_approx(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Estimate predicted wait time quantiles per line and hour of day, within a rank error of 0.2%."""
    return summaries.wait_quantiles(read_predictions(spark, data_dir))


def feed_coverage_approx(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Write daily HyperLogLog sketches of stations and vehicles, and use them to estimate daily and weekly coverage."""
    sketches = Warehouse.scratch(spark).state("daily_coverage_sketches")
    sketches.overwrite(
        summaries.daily_coverage_sketches(read_predictions(spark, data_dir))
    )
    return summaries.trailing_coverage(sketches.read())


def frequent_advisories_approx(spark: SparkSession, data_dir: Tables) -> DataFrame:
    """Return advisory texts that account for at least 0.5% of non-empty station notices."""
    return summaries.frequent_advisories(stg_station_disruptions(spark, data_dir))
