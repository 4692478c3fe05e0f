"""Run log queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.unions import union_all
from farelake.plans.scaling import reports
from farelake.plans.scaling.reports import Experiment
from farelake.runtime.scratch import new_scratch_path
from farelake.sources.run_logs import read_run_log
from farelake.sources.tables import Tables


def horizontal_scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median run time per worker count with ideal linear scaling."""
    return reports.build_scaling_report(
        Tables(spark, data_dir).run_log, Experiment.horizontal
    )


def vertical_scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median run time per core count with ideal linear scaling."""
    return reports.build_scaling_report(
        Tables(spark, data_dir).run_log, Experiment.vertical
    )


def scaling_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speedup from adding workers or cores, and its efficiency relative to linear scaling."""
    runs = Tables(spark, data_dir).run_log
    return union_all(
        reports.build_efficiency_report(runs, experiment) for experiment in Experiment
    )


def warmup_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much longer each configuration's warm-up run took than its mean measured run."""
    return reports.compute_warmup_overhead(Tables(spark, data_dir).run_log)


def mean_time_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean run time for each tested configuration."""
    return reports.compute_mean_run_times(Tables(spark, data_dir).run_log)


def fit_scaling_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Amdahl's law to split each experiment's run time into serial and parallel components."""
    return reports.fit_amdahl(Tables(spark, data_dir).run_log)


def append_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the horizontal runs and then the other runs to a new CSV log, and read the log back."""
    runs = Tables(spark, data_dir).run_log
    log_dir = new_scratch_path(spark, "run-log")
    is_horizontal = F.col("experiment") == Experiment.horizontal.name
    reports.log_runs(runs.filter(is_horizontal), log_dir)
    reports.log_runs(runs.filter(~is_horizontal), log_dir)
    return read_run_log(spark, log_dir).select(
        "log_name", "workers", "run", "total_cores", "time_seconds"
    )
