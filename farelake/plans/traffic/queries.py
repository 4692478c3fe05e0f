"""Entry points for the traffic reports, each reading its tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farelake.plans.traffic import flows, network, timing
from farelake.runtime.scratch import new_scratch_path
from farelake.sources.tables import Tables


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue and tips for each pair of boroughs."""
    tables = Tables(spark, data_dir)
    return flows.compute_borough_flows(tables.stored_trips, tables.taxi_zones)


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly net flow of taxis per zone, showing surpluses and shortages."""
    return flows.compute_hourly_net_flow(Tables(spark, data_dir).stored_trips)


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.2% of trips."""
    return flows.find_frequent_routes(Tables(spark, data_dir).stored_trips)


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly route sketches and estimate distinct routes per month, per year and overall."""
    trips = Tables(spark, data_dir).stored_trips
    return flows.estimate_distinct_routes(
        flows.write_route_sketches(trips, new_scratch_path(spark, "route-summaries"))
    )


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 90th percentile travel time and the median speed per route."""
    return timing.compute_travel_times(Tables(spark, data_dir).stored_trips)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day, which gives the minimum fleet size."""
    return timing.compute_daily_peak_concurrency(Tables(spark, data_dir).stored_trips)


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait between a drop-off and the next pickup in the same zone."""
    return timing.compute_waits_after_dropoff(Tables(spark, data_dir).stored_trips)


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips that started within five minutes of another trip on the same route."""
    return timing.count_shareable_trips(Tables(spark, data_dir).stored_trips)


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank over the trip graph."""
    return network.compute_zone_pagerank(Tables(spark, data_dir).stored_trips)


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between zones, including pairs with no direct trips."""
    return network.find_fastest_paths(Tables(spark, data_dir).stored_trips)


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas using community detection on the trip graph."""
    tables = Tables(spark, data_dir)
    return network.detect_zone_communities(tables.stored_trips, tables.taxi_zones)
