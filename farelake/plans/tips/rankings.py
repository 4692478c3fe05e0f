"""Mean tips by location, payment type and distance. Reports include all trips unless noted otherwise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.trips import (
    mean_tip,
    merged_tip_totals,
    paid_by_card,
    rate_code,
    tip_totals,
)
from farelake.operators.profiling import first_rows
from farelake.plans.boroughs import aggregate_tips_by_borough, add_zone_labels
from farelake.sources.lookups import Lookups

DISTANCE_BANDS_MILES = (0, 1, 2, 5, 10, 20)


def compute_mean_tip_by_location(trips: DataFrame) -> DataFrame:
    """Compute ``avg_tip`` per drop-off location ID. The result is unordered."""
    return trips.groupBy("dolocationid").agg(F.avg("tip_amount").alias("avg_tip"))


def rank_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return labelled drop-off zones by descending mean tip. Unknown location IDs are kept with null labels."""
    return add_zone_labels(compute_mean_tip_by_location(trips), zones).orderBy(
        F.desc("avg_tip"), "dolocationid"
    )


def rank_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``trips`` and ``avg_tip`` per drop-off borough, highest mean first. The mean is over trips, not zones."""
    means = aggregate_tips_by_borough(trips, zones).select(
        "borough", "trips", mean_tip()
    )
    return means.orderBy(F.desc("avg_tip"), "borough")


def roll_up_tips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up tip totals per zone, per borough and overall; ``grain`` identifies the aggregation level."""
    zone_totals = add_zone_labels(
        trips.groupBy("dolocationid").agg(*tip_totals()), zones
    )
    grain = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'all' END"
    )
    # A rollup over empty input has no grand total row, so add a placeholder with zero trips.
    placeholder = trips.sparkSession.range(1, numPartitions=1).selectExpr("0L AS trips")
    return (
        zone_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup("borough", "dolocationid")
        .agg(grain.alias("grain"), *merged_tip_totals())
        .filter("trips > 0 OR grain = 'all'")
        .select("grain", "borough", "dolocationid", "trips", "tip_sum", mean_tip())
    )


def get_top_zones_by_tip(
    trips: DataFrame, zones: DataFrame, top_n: int = 3, min_trips: int = 10
) -> DataFrame:
    """Return each borough's ``top_n`` drop-off zones by mean tip, among zones with at least ``min_trips`` trips."""
    zone_totals = (
        trips.groupBy("dolocationid")
        .agg(*tip_totals())
        .filter(F.col("trips") >= min_trips)
    )
    eligible_zones = add_zone_labels(zone_totals, zones).withColumn(
        "avg_tip", mean_tip()
    )
    # Round to six decimal places so floating-point summation order does not decide ties.
    top_zones = first_rows(
        eligible_zones,
        ["borough"],
        [F.round("avg_tip", 6).desc(), "dolocationid"],
        top_n,
        "place",
    )
    return top_zones.select(
        "borough", "place", "dolocationid", "zone_name", "trips", "avg_tip"
    )


def aggregate_tips_by_payment_and_rate(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute the mean tip and share of tipped trips per payment type and rate code, with their labels."""
    totals = trips.groupBy("payment_type", "ratecodeid").agg(
        *tip_totals(), F.count_if(F.col("tip_amount") > 0).alias("tipped")
    )
    return (
        totals.join(
            lookups.payment_types.toDF("payment_type", "payment_label"),
            "payment_type",
            "left",
        )
        .join(
            lookups.rate_codes.toDF("code", "rate_label"),
            rate_code() == F.col("code"),
            "left",
        )
        .select(
            "payment_type",
            "ratecodeid",
            "payment_label",
            "rate_label",
            "trips",
            mean_tip(),
            (F.col("tipped") / F.col("trips")).alias("tipped_share"),
        )
    )


def compute_card_tip_rates(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute card tips as a fraction of the pre-tip total, per borough and distance band.

    Cash tips are rarely recorded and long trips cost more, so unadjusted borough means mostly reflect
    payment type and trip distance. This report controls for both.
    """
    tip = F.col("tip_amount")
    total = F.col("total_amount")
    distance = F.col("trip_distance")
    distance_band = F.greatest(
        *[F.when(distance >= miles, miles) for miles in DISTANCE_BANDS_MILES]
    )
    zone_totals = (
        trips.filter(paid_by_card() & (distance > 0) & (tip >= 0) & (total > tip))
        .groupBy("dolocationid", distance_band.alias("from_miles"))
        .agg(*tip_totals(), F.sum(total - tip).alias("bills"))
    )
    return (
        add_zone_labels(zone_totals, zones)
        .groupBy("borough", "from_miles")
        .agg(*merged_tip_totals(), F.sum("bills").alias("bills"))
        .select(
            "borough",
            "from_miles",
            "trips",
            mean_tip(),
            F.try_divide("tip_sum", "bills").alias("tip_rate"),
        )
    )
