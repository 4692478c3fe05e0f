"""Tip time series. Window functions run over per-period aggregates, so their input does not grow with trip volume."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farelake.functions.clock import iso_weekday
from farelake.functions.trips import mean_tip, pickup_month
from farelake.plans.boroughs import aggregate_tips_by_borough
from farelake.schemas import PICKUP


def compute_monthly_trend(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the mean tip per borough and pickup month, with prior-month, prior-year and cumulative means."""
    month_window = Window.partitionBy("borough").orderBy(
        F.year("pickup_month") * 12 + F.month("pickup_month")
    )
    return aggregate_tips_by_borough(trips, zones, pickup_month=pickup_month()).select(
        "borough",
        "pickup_month",
        "trips",
        mean_tip(),
        _mean_tip_over(month_window.rangeBetween(-1, -1)).alias("avg_tip_month_before"),
        _mean_tip_over(month_window.rangeBetween(-12, -12)).alias(
            "avg_tip_year_before"
        ),
        _mean_tip_over(month_window.rangeBetween(Window.unboundedPreceding, 0)).alias(
            "avg_tip_to_date"
        ),
    )


def build_daily_series(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute tips per borough for every date in the range of stored months, with a seven-day rolling mean."""
    first_day, last_day = trips.agg(
        F.min("source_month"), F.last_day(F.max("source_month"))
    ).first()
    date_bounds = [F.lit(first_day).cast("date"), F.lit(last_day).cast("date")]
    pickup_date = F.col(PICKUP).cast("date")
    daily = aggregate_tips_by_borough(
        trips.filter(pickup_date.between(*date_bounds)), zones, pickup_date=pickup_date
    )

    # Fill gaps: each row generates the missing dates up to the next row; the first also fills the leading gap.
    date_window = Window.partitionBy("borough").orderBy("pickup_date")
    fill_start = F.when(
        F.lag("pickup_date").over(date_window).isNull(), date_bounds[0]
    ).otherwise(F.col("pickup_date"))
    fill_end = F.coalesce(
        F.date_sub(F.lead("pickup_date").over(date_window), 1), date_bounds[1]
    )
    is_observed_date = F.col("day") == F.col("pickup_date")
    gap_filled = (
        daily.withColumn("days", F.sequence(fill_start, fill_end))
        .withColumn("day", F.explode("days"))
        .select(
            "borough",
            F.col("day").alias("pickup_date"),
            F.when(is_observed_date, F.col("trips")).otherwise(0).alias("trips"),
            F.when(is_observed_date, F.col("tip_sum")).alias("tip_sum"),
        )
    )
    rolling_window = date_window.rowsBetween(-6, 0)
    return gap_filled.select(
        "borough",
        "pickup_date",
        "trips",
        mean_tip(),
        F.sum("trips").over(rolling_window).alias("trips_7d"),
        _mean_tip_over(rolling_window).alias("avg_tip_7d"),
    )


def aggregate_by_weekday_and_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the trip count, mean tip and share of the borough's trips per pickup weekday and hour."""
    hourly = aggregate_tips_by_borough(
        trips, zones, iso_weekday=iso_weekday(F.col(PICKUP)), pickup_hour=F.hour(PICKUP)
    )
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("borough"))
    return hourly.select(
        "borough",
        "iso_weekday",
        "pickup_hour",
        "trips",
        mean_tip(),
        share.alias("trip_share"),
    )


def _mean_tip_over(window: WindowSpec) -> Column:
    return F.try_divide(F.sum("tip_sum").over(window), F.sum("trips").over(window))
