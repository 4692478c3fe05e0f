"""Tip distribution statistics: quantiles, outliers, robust means, sampling and significance tests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.numbers import floor_div, is_finite
from farelake.operators.clipping import sigma_clipped_means
from farelake.operators.joins import join_lookup
from farelake.operators.quantiles import Quantile, compute_exact_quantiles
from farelake.operators.sampling import stratified_sample
from farelake.plans.boroughs import with_borough
from farelake.runtime.scratch import materialize_with_count
from farelake.sources.publishing import replace_table

_REPORTED_QUANTILES = {
    "p25_tip": 0.25,
    "median_tip": 0.5,
    "p75_tip": 0.75,
    "p90_tip": 0.9,
    "p99_tip": 0.99,
}

# Tolerance of a tenth of a cent, so floating-point error cannot flag a tip that is exactly at a threshold.
_MARGIN = 0.001


def compute_zone_tip_quantiles(trips: DataFrame) -> DataFrame:
    """Compute exact tip quartiles and upper percentiles per drop-off zone."""
    quantiles = {
        name: Quantile("tip_amount", probability)
        for name, probability in _REPORTED_QUANTILES.items()
    }
    return compute_exact_quantiles(trips, ["dolocationid"], quantiles, count_as="trips")


def estimate_borough_quantiles(
    trips: DataFrame,
    zones: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate tip percentiles per borough with fixed-size sketches, in one scan and without shuffling trips."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        "tip_amount", probabilities, int(1 / relative_error)
    )
    return (
        _tips_with_borough(trips, zones)
        .groupBy("borough")
        .agg(
            F.count("*").alias("trips"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("borough", "trips", F.explode("estimates").alias("pct", "tip_estimate"))
        .select("borough", "pct", "trips", "tip_estimate")
    )


def find_tip_outliers(
    trips: DataFrame, min_tips: int = 20, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Find trips whose tip is more than ``iqr_multiplier`` interquartile ranges above the zone's third quartile.

    Only positive tips are included: zeros, mostly from cash trips, would pull the quartiles toward zero.
    """
    tip = F.col("tip_amount")
    tipped_trips = trips.filter((tip > 0) & is_finite(tip)).select(
        "row_id", "dolocationid", "tip_amount"
    )
    quartiles = {"q1": Quantile("tip_amount", 0.25), "q3": Quantile("tip_amount", 0.75)}
    fences, fence_count = materialize_with_count(
        compute_exact_quantiles(
            tipped_trips, ["dolocationid"], quartiles, count_as="tips"
        )
        .filter(F.col("tips") >= min_tips)
        .select(
            "dolocationid",
            (F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))).alias(
                "upper_fence"
            ),
        )
    )
    return (
        join_lookup(
            tipped_trips, fences, ["dolocationid"], "inner", max_lookup_rows=fence_count
        )
        .filter(tip - F.col("upper_fence") > _MARGIN)
        .select("row_id", "dolocationid", "tip_amount", "upper_fence")
    )


def compute_sigma_clipped_means(trips: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute each zone's mean tip, dropping tips beyond ``sigmas`` standard deviations until convergence."""
    valid_trips = trips.filter(is_finite("tip_amount"))
    clipped_means = sigma_clipped_means(
        valid_trips, ["dolocationid"], "tip_amount", sigmas, _MARGIN
    )
    return clipped_means.toDF(
        "dolocationid", "trips", "trips_kept", "rounds", "clipped_avg_tip"
    )


def compare_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute Welch's t-statistic for the difference in mean tip between each pair of boroughs.

    Trips are first aggregated to one row per borough, so the window and self-join process only a few rows.
    """
    moments = (
        _tips_with_borough(trips, zones)
        .filter(F.col("borough").isNotNull())
        .groupBy("borough")
        .agg(
            F.count("*").alias("trips"),
            F.avg("tip_amount").alias("avg_tip"),
            # Force zero variance for identical tips; merging partial aggregates can add floating-point error.
            F.expr(
                "if(max(tip_amount) - min(tip_amount) = 0, 0D, var_samp(tip_amount)) AS variance"
            ),
        )
        .filter(F.col("trips") >= 2)
    )
    boroughs = moments.withColumn(
        "place", F.row_number().over(Window.orderBy("borough")) - 1
    )
    boroughs_a = boroughs.toDF(*[f"{name}_a" for name in boroughs.columns])
    boroughs_b = boroughs.toDF(*[f"{name}_b" for name in boroughs.columns])
    preceding_indices = F.explode(F.sequence(F.lit(0), F.col("place_b") - 1))
    return (
        boroughs_b.filter("place_b > 0")
        .withColumn("place_a", preceding_indices)
        .join(boroughs_a, "place_a")
        .withColumn(
            "std_error", F.expr("sqrt(variance_a / trips_a + variance_b / trips_b)")
        )
        .withColumn("t_value", F.expr("try_divide(avg_tip_a - avg_tip_b, std_error)"))
        .select(
            "borough_a",
            "borough_b",
            "trips_a",
            "trips_b",
            "avg_tip_a",
            "avg_tip_b",
            "std_error",
            "t_value",
        )
    )


def write_borough_sample(
    trips: DataFrame,
    zones: DataFrame,
    target: str,
    downsample_factor: int = 10,
    min_sample_size: int = 200,
) -> DataFrame:
    """Publish a sample of trips stratified by borough and read it back.

    ``min_sample_size`` keeps small boroughs represented. The table has all trip columns, so any report can
    read it, plus ``borough`` and ``borough_trips``, the borough's trip count before sampling.
    """

    def compute_sample_size(borough_trips: Column) -> Column:
        return F.greatest(
            floor_div(borough_trips + (downsample_factor - 1), downsample_factor),
            F.lit(min_sample_size),
        )

    sample = stratified_sample(
        with_borough(trips, zones), ["borough"], "row_id", compute_sample_size
    )
    return replace_table(
        sample.select(
            *trips.columns, "borough", F.col("stratum_rows").alias("borough_trips")
        ),
        target,
    )


def estimate_from_sample(sample: DataFrame) -> DataFrame:
    """Estimate the borough tip report from a sample written by :func:`write_borough_sample`."""
    return sample.groupBy("borough").agg(
        F.max("borough_trips").alias("trips"),
        F.count("*").alias("sampled_trips"),
        F.avg("tip_amount").alias("avg_tip_estimate"),
    )


def _tips_with_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return with_borough(trips, zones).select("borough", "tip_amount")
