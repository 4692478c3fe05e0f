"""Graph analysis with zones as nodes and trips as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import MICROS_PER_SECOND
from farelake.functions.trips import duration_seconds, has_typical_duration
from farelake.operators.communities import find_communities
from farelake.operators.pagerank import pagerank
from farelake.operators.quantiles import Quantile, compute_exact_quantiles
from farelake.operators.shortest_paths import shortest_paths
from farelake.plans.traffic.flows import count_trips_by_route
from farelake.schemas import ROUTE

# Median durations are integer multiples of half a microsecond, so equal path costs compare exactly in that unit.
_TICKS_PER_SECOND = 2 * MICROS_PER_SECOND


def compute_zone_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each zone's PageRank ``score``: the probability that a random walk along trips is in that zone."""
    scores = pagerank(count_trips_by_route(trips).toDF("src", "dst", "weight"))
    return scores.select(F.col("node").cast("int").alias("location_id"), "score")


def find_fastest_paths(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest travel time between all connected zones, using median route durations as edge weights.

    A route becomes an edge only if it has at least ``min_trips`` trips of typical duration, so its median is reliable.
    """
    durations = (
        _filter_interzone_trips(trips)
        .filter(has_typical_duration())
        .withColumn("seconds", duration_seconds())
    )
    medians = compute_exact_quantiles(
        durations, ROUTE, {"median": Quantile("seconds", 0.5)}, count_as="trips"
    )
    edges = medians.filter(F.col("trips") >= min_trips).select(
        *ROUTE, F.round(F.col("median") * _TICKS_PER_SECOND).cast("long")
    )
    paths = shortest_paths(edges.toDF("src", "dst", "cost"))
    return paths.withColumn("cost", F.col("cost") / _TICKS_PER_SECOND).toDF(
        "from_id", "to_id", "path_seconds", "legs"
    )


def detect_zone_communities(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Detect communities of zones whose trips mostly stay within the community.

    Communities are initialized from the boroughs, then refined based on trip counts between zones.
    """
    edges = count_trips_by_route(_filter_interzone_trips(trips)).toDF(
        "src", "dst", "weight"
    )
    initial_labels = zones.select("location_id", "borough").toDF("node", "label")
    return find_communities(edges, initial_labels).toDF(
        "location_id", "linked_trips", "community_id"
    )


def _filter_interzone_trips(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("pulocationid") != F.col("dolocationid"))
