"""Overwrite stored months with corrected data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.cleaning import clean
from farelake.operators.months import get_distinct_months
from farelake.runtime.scratch import materialize, materialize_with_metrics
from farelake.schemas import TRIP_COLUMNS
from farelake.sources.publishing import working_beside, write_parquet
from farelake.sources.store import TripStore, format_month_partition


def apply_corrections(store: TripStore, corrections: DataFrame) -> DataFrame:
    """Overwrite each stored month for which ``corrections`` has complete rows, and report on every stored month.

    Months are overwritten in full and committed together. Months that have no corrections or already match
    them are not rewritten. Corrections for months that are not in the store are ignored.
    """
    store.open_for_writing()
    month = F.col("source_month")
    stored_trips = store.trips()
    stats_before, metrics = materialize_with_metrics(
        stored_trips.groupBy(month).agg(F.count("*").alias("rows_before")),
        months=F.collect_set(month),
    )
    corrected_trips = clean(
        corrections.filter(month.isin(metrics["months"])), carry=["source_month"]
    )
    corrected_months = get_distinct_months(corrected_trips, month)
    changes = materialize(
        _count_changes(
            stored_trips.filter(month.isin(corrected_months)), corrected_trips
        )
    )
    if changed_months := get_distinct_months(
        changes.filter("rows_added + rows_removed > 0"), month
    ):
        with working_beside(store.location) as work_dir:
            write_parquet(
                corrected_trips.filter(month.isin(changed_months)),
                work_dir / "months",
                partition_by=["source_month"],
            )
            store.put_months(
                {
                    m: work_dir / "months" / format_month_partition(m)
                    for m in changed_months
                }
            )

    stats_after = (
        store.trips()
        .groupBy(month)
        .agg(F.count("*").alias("rows_after"), F.sum("tip_amount").alias("tip_sum"))
    )
    return (
        stats_before.join(stats_after, "source_month")
        .join(changes, "source_month", "left")
        .select(
            month,
            F.when(month.isin(corrected_months), "replaced")
            .otherwise("untouched")
            .alias("action"),
            "rows_before",
            "rows_after",
            F.zeroifnull("rows_added").alias("rows_added"),
            F.zeroifnull("rows_removed").alias("rows_removed"),
            "tip_sum",
        )
    )


def _count_changes(old_trips: DataFrame, new_trips: DataFrame) -> DataFrame:
    """Count rows added and removed per month, using signed counts to get both multiset differences in one shuffle."""
    signed_trips = new_trips.withColumn("copies", F.lit(1)).unionByName(
        old_trips.withColumn("copies", F.lit(-1))
    )
    return (
        signed_trips.groupBy("source_month", *TRIP_COLUMNS)
        .agg(F.sum("copies").alias("gained"))
        .groupBy("source_month")
        .agg(
            F.expr("sum(greatest(gained, 0)) AS rows_added"),
            F.expr("sum(greatest(-gained, 0)) AS rows_removed"),
        )
    )
