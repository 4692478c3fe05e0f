"""Per-zone tip totals, updated incrementally by month without rescanning historical trips."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.trips import mean_tip, merged_tip_totals, tip_totals
from farelake.runtime.filesystem import Location
from farelake.runtime.scratch import materialize_with_metrics
from farelake.sources.publishing import (
    OverwriteMode,
    publishing,
    recover,
    write_parquet,
)

_TOTALS_SCHEMA = "dolocationid int, trips bigint, trips_added bigint, tip_sum double"


class TipTotals:
    """A directory holding the ``totals`` table and its processed ``months``. Both are always committed together."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._location = Location(spark, path)

    def read(self) -> DataFrame:
        """Return totals per drop-off location ID. ``trips_added`` counts trips merged after the initial build."""
        return self._table("totals", _TOTALS_SCHEMA).select("*", mean_tip())

    def months(self) -> set[date]:
        """Return the months that have already been processed."""
        return {row.source_month for row in self._month_table().collect()}

    def build(self, stored_trips: DataFrame) -> None:
        """Build the initial totals from all stored trips, unless the totals already exist."""
        recover(self._location)
        if not self._location.exists():
            self._add(stored_trips, is_first_build=True)

    def merge(self, trips: DataFrame) -> None:
        """Merge complete months of cleaned trips. Processed months are skipped, so the merge is idempotent."""
        recover(self._location)
        self._add(
            trips.filter(~F.col("source_month").isin(list(self.months()))),
            is_first_build=False,
        )

    def _add(self, trips: DataFrame, is_first_build: bool) -> None:
        batch_totals, metrics = materialize_with_metrics(
            trips.groupBy("source_month", "dolocationid").agg(*tip_totals()),
            rows=F.count("*"),
        )
        totals = batch_totals.drop("source_month").withColumn(
            "trips_added", F.col("trips") * int(not is_first_build)
        )
        months = batch_totals.select("source_month")
        if not is_first_build:
            if not metrics["rows"]:
                return
            totals = totals.unionByName(self._table("totals", _TOTALS_SCHEMA))
            months = months.union(self._month_table())
        merged = totals.groupBy("dolocationid").agg(
            *merged_tip_totals(), F.sum("trips_added").alias("trips_added")
        )
        with publishing(
            self._spark, self._location.uri, OverwriteMode.EVERYTHING
        ) as staging_dir:
            write_parquet(merged, staging_dir / "totals")
            write_parquet(months.distinct(), staging_dir / "months")

    def _month_table(self) -> DataFrame:
        return self._table("months", "source_month date")

    def _table(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet((self._location / name).pattern)
