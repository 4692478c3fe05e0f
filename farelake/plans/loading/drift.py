"""Compare landed and stored value distributions to detect unit or code changes that pass schema validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.numbers import is_finite
from farelake.operators.cleaning import conform
from farelake.operators.ordered import add_running_sums
from farelake.operators.unions import union_all
from farelake.runtime.scratch import materialize
from farelake.schemas import DROPOFF, PICKUP, TRIP_COLUMNS

NUMERIC_COLUMNS = [name for name in TRIP_COLUMNS if name not in (PICKUP, DROPOFF)]


def compute_value_drift(
    landed_dfs: Sequence[DataFrame], stored_trips: DataFrame
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the full store per landed month and numeric column.

    Missing, uncastable and infinite values are excluded individually; the distance is null if either side has
    no valid values. Each table is scanned once, and value counts are pre-aggregated before any shuffle.
    """
    landed_trips = union_all(conform(df, carry=["source_month"]) for df in landed_dfs)
    counts = (
        _unpivot_numeric_values(landed_trips, F.col("source_month"))
        .union(_unpivot_numeric_values(stored_trips, F.lit(None).cast("date")))
        .groupBy("column_name", "value", "source_month")
        .count()
    )
    is_stored = F.isnull("source_month")
    valid_count = F.when(F.isnotnull("value"), F.col("count")).otherwise(0)
    # Each collected list is bounded by the number of months. Invalid values get a zero count so no month is dropped.
    per_value = counts.groupBy("column_name", "value").agg(
        F.sum(F.when(is_stored, valid_count).otherwise(0)).alias("store"),
        F.collect_list(
            F.when(~is_stored, F.struct("source_month", valid_count.alias("month")))
        ).alias("months"),
    )
    store_cumulative = add_running_sums(
        materialize(per_value), ["column_name"], ["value"], ["store"]
    )
    per_month = materialize(
        store_cumulative.select("*", F.inline("months")).drop("months")
    )

    # The CDF difference (month - store) is highest at one of the month's values and lowest just before one.
    d_plus = "try_divide(month_before + month, month_total) - try_divide(store_before + store, store_total)"
    d_minus = (
        "try_divide(store_before, store_total) - try_divide(month_before, month_total)"
    )
    return (
        add_running_sums(
            per_month, ["source_month", "column_name"], ["value"], ["month"]
        )
        .groupBy("source_month", "column_name")
        .agg(
            F.max("month_total").alias("month_values"),
            F.max("store_total").alias("store_values"),
            F.expr(f"max(greatest({d_plus}, {d_minus})) AS ks_distance"),
        )
    )


def _unpivot_numeric_values(trips: DataFrame, month: Column) -> DataFrame:
    finite = [
        F.when(is_finite(value := F.col(name).cast("double")), value).alias(name)
        for name in NUMERIC_COLUMNS
    ]
    return trips.select(month.alias("source_month"), *finite).unpivot(
        "source_month", None, "column_name", "value"
    )
