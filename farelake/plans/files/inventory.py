"""Reports over a recursive file listing of ``file_path`` and ``size_bytes``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import paths
from farelake.functions.sizes import (
    DEFAULT_BAND,
    DEFAULT_BUDGET_BYTES,
    GIB,
    MIB,
    SizeBand,
)
from farelake.functions.trips import months_late
from farelake.schemas import PICKUP


def filter_parquet_files(listing: DataFrame, folder: str | None = None) -> DataFrame:
    """Return the listed Parquet files with a ``folder`` column, optionally only those directly in ``folder``."""
    path = F.col("file_path")
    files = listing.filter(paths.is_parquet(path)).withColumn(
        "folder", paths.folder_of(path)
    )
    return files if folder is None else files.filter(F.col("folder") == folder)


def build_manifest(listing: DataFrame, band: SizeBand = DEFAULT_BAND) -> DataFrame:
    """List every Parquet file with its path components, source month, size and size class."""
    name = paths.file_name(F.col("file_path"))
    size = F.col("size_bytes")
    return filter_parquet_files(listing).select(
        "file_path",
        "folder",
        name.alias("file_name"),
        paths.parquet_stem(name).alias("stem"),
        paths.month_in_name(name).alias("source_month"),
        (size / MIB).alias("size_mib"),
        band.classify(size).alias("size_class"),
    )


def compute_folder_sizes(
    listing: DataFrame, budget_bytes: int = DEFAULT_BUDGET_BYTES
) -> DataFrame:
    """Compute each folder's recursive file count and logical size, and flag folders that reach the budget."""
    direct_totals = listing.groupBy(
        paths.folder_of(F.col("file_path")).alias("folder")
    ).agg(F.count("*").alias("file_count"), F.sum("size_bytes").alias("logical_bytes"))
    size = F.col("logical_bytes")
    return (
        direct_totals.withColumn(
            "folder", F.explode(paths.folder_with_ancestors(F.col("folder")))
        )
        .groupBy("folder")
        .agg(
            F.sum("file_count").alias("file_count"), F.sum(size).alias("logical_bytes")
        )
        .withColumns({"size_gib": size / GIB, "budget_reached": size >= budget_bytes})
    )


def find_missing_months(listing: DataFrame) -> DataFrame:
    """Find the months missing from the years each folder's files span, with their load order (newest first)."""
    month = paths.month_in_name(paths.file_name(F.col("file_path")))
    # The collected set is bounded by the number of calendar months, regardless of the file count.
    stored_months = (
        filter_parquet_files(listing)
        .groupBy("folder")
        .agg(F.collect_set(month).alias("months"))
    )
    calendar = F.expr("""sequence(make_date(year(array_max(months)), 12, 1),
                    make_date(year(array_min(months)), 1, 1),
                    INTERVAL -1 MONTH)""")
    missing_months = F.posexplode(F.array_except(calendar, "months")).alias(
        "place", "source_month"
    )
    return stored_months.select("folder", missing_months).select(
        "folder",
        "source_month",
        paths.monthly_file_name(F.col("source_month")).alias("out_name"),
        (F.col("place") + 1).alias("load_order"),
    )


def flag_months_within_budget(
    listing: DataFrame, budget_bytes: int = DEFAULT_BUDGET_BYTES
) -> DataFrame:
    """Flag each folder's stored months that a backfill into an empty folder would have loaded.

    A month is ``within_budget`` if the total size of all newer months is below the budget. The remaining
    months are the first candidates for archiving.
    """
    month = paths.month_in_name(paths.file_name(F.col("file_path"))).alias(
        "source_month"
    )
    newest_first = Window.partitionBy("folder").orderBy(F.desc("source_month"))
    return (
        filter_parquet_files(listing)
        .groupBy("folder", month)
        .agg(F.count("*").alias("file_count"), F.sum("size_bytes").alias("month_bytes"))
        .filter(F.col("source_month").isNotNull())
        .withColumn(
            "newer_bytes",
            F.sum("month_bytes").over(newest_first) - F.col("month_bytes"),
        )
        .withColumn("within_budget", F.col("newer_bytes") < budget_bytes)
    )


def reconcile_listing(listing: DataFrame, folder: str, trips: DataFrame) -> DataFrame:
    """Reconcile a store folder's file listing with the trips read from it.

    ``no_rows`` marks a listed file with no trips, and ``unlisted`` marks a file that has trips but is
    missing from the listing. The pickup ranges reveal files that contain trips from other months.
    """
    listed_files = filter_parquet_files(listing, folder).select(
        "file_path", "size_bytes"
    )
    file_stats = trips.groupBy("file_path").agg(
        F.count("*").alias("row_count"),
        F.count_if(months_late() != 0).alias("rows_outside_month"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )
    status = (
        F.when(F.isnull("size_bytes"), "unlisted")
        .when(F.isnull("row_count"), "no_rows")
        .otherwise("ok")
    )
    return (
        listed_files.join(file_stats, "file_path", "full")
        .select(
            "file_path", status.alias("status"), "size_bytes", *file_stats.columns[1:]
        )
        .fillna(0, ["row_count", "rows_outside_month"])
    )
