"""Audit the rows dropped by cleaning and measure the resulting bias in reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from farelake.functions.trips import tip_totals
from farelake.operators.cleaning import conform, is_complete
from farelake.operators.profiling import per_column
from farelake.operators.unions import union_all
from farelake.plans.boroughs import add_zone_labels
from farelake.schemas import TRIP_COLUMNS

_FINE, _NULL, _BAD = 0, 1, 2


def summarize_drop_causes(landed_dfs: Sequence[DataFrame]) -> DataFrame:
    """For each month and trip column, count nulls, invalid values and rows dropped because of that column alone."""

    def build_metrics(field: StructField) -> dict[str, Column]:
        return {
            "rows_read": F.count("*"),
            "rows_dropped": F.expr("count_if(faults > 0)"),
            "null_values": F.expr(f"count_if({field.name} = {_NULL})"),
            "bad_values": F.expr(f"count_if({field.name} = {_BAD})"),
            "sole_cause": F.expr(f"count_if({field.name} != {_FINE} AND faults = 1)"),
        }

    error_count = F.expr(" + ".join(f"int({name} != {_FINE})" for name in TRIP_COLUMNS))
    classified_rows = union_all(map(_classify_column_values, landed_dfs)).withColumn(
        "faults", error_count
    )
    return per_column(classified_rows, ["source_month"], TRIP_COLUMNS, build_metrics)


def measure_cleaning_bias(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare each borough's mean tip across all, kept and dropped landed rows, ignoring null tips."""
    zone_totals = (
        raw_trips.dropna(subset=["tip_amount"])
        .groupBy("dolocationid", is_complete(raw_trips).alias("kept"))
        .agg(*tip_totals())
    )
    return (
        add_zone_labels(zone_totals, zones)
        .groupBy("borough")
        .agg(
            F.expr("sum(if(kept, trips, 0)) AS kept_trips"),
            F.expr("sum(if(kept, 0, trips)) AS dropped_trips"),
            F.expr("sum(tip_sum) / sum(trips) AS avg_tip_all"),
            F.expr(
                "sum(tip_sum) FILTER (WHERE kept) / sum(trips) FILTER (WHERE kept) AS avg_tip_kept"
            ),
            F.expr(
                "sum(tip_sum) FILTER (WHERE !kept) / sum(trips) FILTER (WHERE !kept) AS avg_tip_dropped"
            ),
        )
    )


def _classify_column_values(rows: DataFrame) -> DataFrame:
    source_null_flags = {f"{name}_came_null": F.isnull(name) for name in TRIP_COLUMNS}
    conformed = conform(
        rows.withColumns(source_null_flags), carry=["source_month", *source_null_flags]
    )
    status_exprs = [
        f"CASE WHEN {name}_came_null THEN {_NULL} WHEN {name} IS NULL THEN {_BAD} ELSE {_FINE} END AS {name}"
        for name in TRIP_COLUMNS
    ]
    return conformed.selectExpr("source_month", *status_exprs)
