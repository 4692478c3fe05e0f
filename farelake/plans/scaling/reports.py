"""Benchmark reports. Run 0 of each configuration is a cluster warm-up and is excluded from the measured runs."""

from enum import Enum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.numbers import is_finite
from farelake.operators.quantiles import Quantile, compute_exact_quantiles
from farelake.operators.regression import fit_least_squares
from farelake.sources.run_logs import append_to_run_log

_CONFIGURATION = ["log_name", "workers", "total_cores", "executor_memory"]


class Experiment(Enum):
    """Scaling experiment type. The value is the configuration column that the experiment varies."""

    horizontal = "workers"
    vertical = "total_cores"


def filter_measured_runs(runs: DataFrame) -> DataFrame:
    """Drop warm-up runs and runs with no recorded time."""
    return runs.filter(F.col("run") > 0).dropna(subset=["time_seconds"])


def log_runs(runs: DataFrame, log_dir: str) -> None:
    """Append the measured runs to a CSV log, rounding times to two decimal places."""
    measured_runs = filter_measured_runs(runs).withColumn(
        "time_seconds", F.round("time_seconds", 2)
    )
    append_to_run_log(measured_runs, log_dir)


def build_scaling_report(runs: DataFrame, experiment: Experiment) -> DataFrame:
    """Compare the median run time with ideal linear scaling for each log and cluster size.

    The baseline is the log's smallest cluster size. Runs with a null experiment are treated as part of this one.
    """
    return _compare_to_baseline(runs, experiment).drop("baseline_seconds")


def build_efficiency_report(runs: DataFrame, experiment: Experiment) -> DataFrame:
    """Compute ``speedup`` and parallel ``efficiency`` per log and ``setting``, relative to the smallest cluster."""
    return _compare_to_baseline(runs, experiment).select(
        "log_name",
        F.lit(experiment.name).alias("experiment"),
        F.col(experiment.value).alias("setting"),
        "runs",
        F.try_divide("baseline_seconds", "median_seconds").alias("speedup"),
        F.try_divide("ideal_seconds", "median_seconds").alias("efficiency"),
    )


def compute_warmup_overhead(runs: DataFrame) -> DataFrame:
    """Compute warm-up time minus mean measured time per configuration: the cold-start cost of a one-off job."""
    time, run = F.col("time_seconds"), F.col("run")
    return (
        runs.dropna(subset=["time_seconds"])
        .groupBy(_CONFIGURATION)
        .agg(
            F.avg(F.when(run == 0, time)).alias("warmup_seconds"),
            F.avg(F.when(run > 0, time)).alias("mean_seconds"),
        )
        .withColumn("overhead_seconds", F.col("warmup_seconds") - F.col("mean_seconds"))
        .filter(F.col("overhead_seconds").isNotNull())
    )


def compute_mean_run_times(runs: DataFrame) -> DataFrame:
    """Compute the run count and mean time per log and configuration of workers, cores and memory."""
    runs_by_config = filter_measured_runs(runs).groupBy(_CONFIGURATION)
    return runs_by_config.agg(
        F.count("*").alias("runs"), F.avg("time_seconds").alias("mean_seconds")
    )


def fit_amdahl(runs: DataFrame) -> DataFrame:
    """Fit ``time = serial_seconds + parallel_seconds / cores`` to each log with several core counts."""
    valid_runs = filter_measured_runs(runs).filter(
        (F.col("total_cores") > 0) & is_finite("time_seconds")
    )
    valid_runs = valid_runs.withColumn("per_core", 1 / F.col("total_cores"))
    fits = fit_least_squares(valid_runs, ["log_name"], ["per_core"], "time_seconds")
    return fits.filter("intercept IS NOT NULL").selectExpr(
        "log_name",
        "rows AS runs",
        "intercept AS serial_seconds",
        "per_core AS parallel_seconds",
    )


def _compare_to_baseline(runs: DataFrame, experiment: Experiment) -> DataFrame:
    size_col = experiment.value
    matches_experiment = (
        F.coalesce("experiment", F.lit(experiment.name)) == experiment.name
    )
    valid_runs = filter_measured_runs(runs).filter(
        matches_experiment & (F.col(size_col) > 0)
    )
    quantiles = {"median_seconds": Quantile("time_seconds", 0.5)}
    medians = compute_exact_quantiles(
        valid_runs, ["log_name", size_col], quantiles, count_as="runs"
    )
    # Window partitions stay small: one row per cluster size, regardless of the number of runs.
    size_window = Window.partitionBy("log_name").orderBy(size_col)
    baseline_seconds = F.first("median_seconds").over(size_window)
    ideal_seconds = baseline_seconds * (
        F.first(size_col).over(size_window) / F.col(size_col)
    )
    return medians.withColumns(
        {"baseline_seconds": baseline_seconds, "ideal_seconds": ideal_seconds}
    )
