"""Tip queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.cleaning import clean
from farelake.operators.months import split_months_into_batches
from farelake.plans.tips import distribution, rankings, trends
from farelake.plans.tips.totals import TipTotals
from farelake.runtime.scratch import new_scratch_path
from farelake.sources.lookups import Lookups
from farelake.sources.tables import Tables


def avg_tip_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drop-off boroughs by mean tip across all stored trips. This is the main report."""
    tables = Tables(spark, data_dir)
    return rankings.rank_boroughs(
        tables.stored_trips, Lookups(tables.lookup_docs).zones
    ).drop("trips")


def avg_tip_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drop-off zones by mean tip, including their borough and name."""
    tables = Tables(spark, data_dir)
    return rankings.rank_zones(tables.stored_trips, Lookups(tables.lookup_docs).zones)


def avg_tip_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip per drop-off location ID."""
    return rankings.compute_mean_tip_by_location(Tables(spark, data_dir).stored_trips)


def tip_rollup_borough_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up tips at the zone, borough and citywide levels in one table."""
    tables = Tables(spark, data_dir)
    return rankings.roll_up_tips(tables.stored_trips, tables.taxi_zones)


def top_zones_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's top three drop-off zones by mean tip."""
    tables = Tables(spark, data_dir)
    return rankings.get_top_zones_by_tip(tables.stored_trips, tables.taxi_zones)


def tip_by_payment_and_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tip and share of tipped trips by payment type and rate code."""
    tables = Tables(spark, data_dir)
    return rankings.aggregate_tips_by_payment_and_rate(
        tables.stored_trips, Lookups(tables.lookup_docs)
    )


def card_tip_rate_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card tips as a fraction of the pre-tip total, by borough and distance band."""
    tables = Tables(spark, data_dir)
    return rankings.compute_card_tip_rates(tables.stored_trips, tables.taxi_zones)


def monthly_tip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean tips per borough, with prior-month, prior-year and cumulative means."""
    tables = Tables(spark, data_dir)
    return trends.compute_monthly_trend(tables.stored_trips, tables.taxi_zones)


def rolling_daily_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily tip series per borough, with a seven-day rolling mean."""
    tables = Tables(spark, data_dir)
    return trends.build_daily_series(tables.stored_trips, tables.taxi_zones)


def tip_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and tips per borough for each hour of the week."""
    tables = Tables(spark, data_dir)
    return trends.aggregate_by_weekday_and_hour(tables.stored_trips, tables.taxi_zones)


def tip_quantiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact tip quantiles per drop-off zone, as a summary that is robust to outliers."""
    return distribution.compute_zone_tip_quantiles(Tables(spark, data_dir).stored_trips)


def approx_tip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low-cost approximations of the median and upper tip percentiles per borough."""
    tables = Tables(spark, data_dir)
    return distribution.estimate_borough_quantiles(
        tables.stored_trips, tables.taxi_zones
    )


def tip_outlier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose tip is a high outlier for their drop-off zone."""
    return distribution.find_tip_outliers(Tables(spark, data_dir).stored_trips)


def clipped_tip_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sigma-clipped mean tip per drop-off zone."""
    return distribution.compute_sigma_clipped_means(
        Tables(spark, data_dir).stored_trips
    )


def borough_tip_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise t-statistics to assess whether borough mean tips differ significantly."""
    tables = Tables(spark, data_dir)
    return distribution.compare_boroughs(tables.stored_trips, tables.taxi_zones)


def sampled_borough_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sample stratified by borough and estimate the borough report from it."""
    tables = Tables(spark, data_dir)
    target = new_scratch_path(spark, "sample")
    return distribution.estimate_from_sample(
        distribution.write_borough_sample(
            tables.stored_trips, tables.taxi_zones, target
        )
    )


def merge_tip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-zone tip totals from the store, then incrementally merge in new months of raw trips."""
    tables = Tables(spark, data_dir)
    totals = TipTotals(spark, new_scratch_path(spark, "tip-totals"))
    totals.build(tables.stored_trips)
    raw_trips = tables.raw_trips
    cleaned_trips = clean(raw_trips, carry=["source_month"])
    for months in split_months_into_batches(
        raw_trips, F.col("source_month"), batches=2
    ):
        totals.merge(cleaned_trips.filter(F.col("source_month").isin(months)))
    return totals.read()
