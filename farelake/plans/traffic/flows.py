"""Origin-destination trip flows, aggregated by borough, zone and route."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.sketches import distinct_sketch
from farelake.functions.trips import mean_tip, tip_totals
from farelake.plans.boroughs import with_borough
from farelake.runtime.scratch import materialize_with_metrics
from farelake.schemas import DROPOFF, PICKUP, ROUTE
from farelake.sources.publishing import replace_table


def count_trips_by_route(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per ordered pair of pickup and drop-off location IDs."""
    return trips.groupBy(ROUTE).agg(F.count("*").alias("trips"))


def compute_borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, revenue, mean tip and share of the origin's trips per origin-destination borough pair."""
    enriched = with_borough(trips, zones, "pulocationid", "pickup_borough")
    enriched = with_borough(enriched, zones, "dolocationid", "dropoff_borough")
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("pickup_borough"))
    return (
        enriched.groupBy("pickup_borough", "dropoff_borough")
        .agg(*tip_totals(), F.sum("total_amount").alias("total_sum"))
        .select(
            "pickup_borough",
            "dropoff_borough",
            "trips",
            "total_sum",
            mean_tip(),
            share.alias("origin_share"),
        )
    )


def compute_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Compute drop-offs minus pickups per zone for all 24 hours. A rising running total indicates idle taxis."""
    events = trips.selectExpr(
        "pulocationid AS location_id",
        f"hour({PICKUP}) AS hour_of_day",
        "1 AS pickups",
        "0 AS dropoffs",
    ).union(trips.selectExpr("dolocationid", f"hour({DROPOFF})", "0", "1"))
    counts = F.struct(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")
    )
    return (
        events.groupBy("location_id", "hour_of_day")
        .agg(counts.alias("counts"))
        .groupBy("location_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour_of_day", "counts"))).alias(
                "day"
            )
        )
        .selectExpr("*", "explode(sequence(0, 23)) AS hour_of_day")
        .selectExpr(
            "location_id",
            "hour_of_day",
            "zeroifnull(day[hour_of_day].pickups) AS pickups",
            "zeroifnull(day[hour_of_day].dropoffs) AS dropoffs",
        )
        .withColumn("net_flow", F.col("dropoffs") - F.col("pickups"))
        .withColumn(
            "running_net",
            F.sum("net_flow").over(
                Window.partitionBy("location_id").orderBy("hour_of_day")
            ),
        )
    )


def find_frequent_routes(trips: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find routes whose share of all trips is at least ``min_support``.

    Partial aggregation reduces each task's trips to one count per route before the shuffle. That is as cheap
    as a frequent-items sketch, so no approximation is needed and ``trips_estimate`` is exact.
    """
    route_counts, metrics = materialize_with_metrics(
        count_trips_by_route(trips), trips=F.sum("trips")
    )
    frequent_routes = route_counts.filter(
        F.col("trips") / (metrics["trips"] or 1) >= min_support
    )
    return frequent_routes.withColumnRenamed("trips", "trips_estimate")


def write_route_sketches(trips: DataFrame, target: str) -> DataFrame:
    """Publish each month's ``trips`` count and HyperLogLog sketch of ``routes``, and read the table back."""
    sketches = trips.groupBy("source_month").agg(
        F.count("*").alias("trips"), distinct_sketch(F.xxhash64(*ROUTE)).alias("routes")
    )
    return replace_table(sketches, target)


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct route counts per month, per year and overall, using only the monthly sketches."""
    periods = F.array(
        *[F.date_format("source_month", fmt) for fmt in ("yyyy-MM", "yyyy")]
    )
    by_period = (
        sketches.withColumn("period_name", F.explode(periods))
        .groupBy("period_name")
        .agg(*_build_sketch_merge_aggregates())
    )
    return by_period.union(
        sketches.agg(F.lit("all"), *_build_sketch_merge_aggregates())
    )


def _build_sketch_merge_aggregates() -> list[Column]:
    return [
        F.zeroifnull(F.sum("trips")).alias("trips"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes_estimate"),
    ]
