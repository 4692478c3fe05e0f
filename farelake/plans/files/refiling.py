"""Repartition the store by pickup month."""

from pyspark.sql import DataFrame

from farelake.functions.trips import months_late, pickup_month, tip_totals
from farelake.sources.publishing import replace_table


def repartition_by_pickup_month(trips: DataFrame, target: str) -> DataFrame:
    """Publish all trips partitioned by ``pickup_month``, and aggregate the output by pickup and source month.

    Nearly every source file contains a few trips from other months. Rebalancing avoids writing those as
    small files, while still spreading a skewed month over many tasks.
    """
    rebalanced_trips = trips.withColumn("pickup_month", pickup_month()).hint(
        "rebalance", "pickup_month"
    )
    return (
        replace_table(rebalanced_trips, target, partition_by=["pickup_month"])
        .groupBy("pickup_month", "source_month")
        .agg(*tip_totals())
        .select(
            "pickup_month",
            "source_month",
            months_late("pickup_month").alias("months_late"),
            "trips",
            "tip_sum",
        )
    )
