"""Enrich trips or trip aggregates with zone labels.

The zone table has one row per id, so the joins preserve the row count. Unknown ids and zones
without a borough all get a null borough.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.trips import merged_tip_totals, tip_totals
from farelake.operators.joins import join_lookup


def add_zone_labels(
    totals: DataFrame, zones: DataFrame, location_col: str = "dolocationid"
) -> DataFrame:
    """Add the zone table's labels to rows that are already aggregated by ``location_col``.

    The join key is no longer skewed after aggregation, so Spark is left to choose the join strategy.
    """
    return totals.join(
        zones.withColumnRenamed("location_id", location_col), location_col, "left"
    )


def with_borough(
    trips: DataFrame,
    zones: DataFrame,
    location_col: str = "dolocationid",
    output_col: str = "borough",
) -> DataFrame:
    """Add the borough of ``location_col`` to each trip as ``output_col``."""
    return join_lookup(
        trips,
        zones.select("location_id", "borough").toDF(location_col, output_col),
        [location_col],
    )


def aggregate_tips_by_borough(
    trips: DataFrame, zones: DataFrame, **keys: Column
) -> DataFrame:
    """Return ``trips`` and ``tip_sum`` grouped by drop-off ``borough`` and any additional named ``keys``.

    Trips are pre-aggregated by zone, so only the zone totals are joined and shuffled.
    """
    per_zone = trips.groupBy(
        F.col("dolocationid"), *[key.alias(name) for name, key in keys.items()]
    )
    return (
        add_zone_labels(per_zone.agg(*tip_totals()), zones)
        .groupBy("borough", *keys)
        .agg(*merged_tip_totals())
    )
