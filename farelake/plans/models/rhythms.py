"""Cluster zones by their hourly pickup distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.clustering import cluster_points
from farelake.schemas import PICKUP


def build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return each pickup zone's ``trips`` count and ``point``, a 24-element vector of hourly pickup shares."""
    return (
        trips.groupBy("pulocationid", F.hour(PICKUP).alias("hour"))
        .agg(F.count("*").alias("trips"))
        .groupBy("pulocationid")
        .agg(
            F.sum("trips").alias("trips"),
            F.map_from_entries(F.collect_list(F.struct("hour", "trips"))).alias("day"),
        )
        .filter(F.col("trips") >= min_trips)
        .selectExpr(
            "pulocationid",
            "trips",
            "transform(sequence(0, 23), h -> zeroifnull(day[h]) / trips) AS point",
        )
    )


def cluster_zones(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster zones with at least ``min_trips`` trips by hourly profile, independent of trip volume."""
    clustered = cluster_points(
        build_hourly_profiles(trips, min_trips), "pulocationid", num_clusters
    )
    return clustered.select("pulocationid", "trips", "cluster_id", "centre_distance")
