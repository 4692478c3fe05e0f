"""File reports and rewrites over a folder of tables. Rewritten data goes to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.plans.files import inventory, planning
from farelake.plans.files.refiling import repartition_by_pickup_month
from farelake.plans.files.regrouping import compact_rows
from farelake.plans.files.resizing import resize_folder
from farelake.runtime.scratch import new_scratch_path
from farelake.sources.parquet_folder import FILE_COLUMN, POSITION_COLUMN
from farelake.sources.tables import LISTED_STORE_FOLDER, Tables


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lake's Parquet files with their month, size and size class."""
    return inventory.build_manifest(Tables(spark, data_dir).lake_files)


def folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size of every lake folder with the storage budget."""
    return inventory.compute_folder_sizes(Tables(spark, data_dir).lake_files)


def pending_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months not yet loaded into each lake folder."""
    return inventory.find_missing_months(Tables(spark, data_dir).lake_files)


def months_within_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the stored months of each lake folder that fit the storage budget, counting from the newest."""
    return inventory.flag_months_within_budget(Tables(spark, data_dir).lake_files)


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store's listing with the trips read from it, file by file."""
    tables = Tables(spark, data_dir)
    return inventory.reconcile_listing(
        tables.store_files, LISTED_STORE_FOLDER, tables.stored_trips
    )


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the outputs that one compaction pass would write in every lake folder."""
    return planning.plan_compaction_pass(
        inventory.filter_parquet_files(Tables(spark, data_dir).lake_files)
    ).drop("half")


def compact_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate compaction to convergence and report each lake folder's pass count and final file statistics."""
    return planning.simulate_compaction(
        inventory.filter_parquet_files(Tables(spark, data_dir).lake_files)
    )


def compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one compaction pass over the store, using the file sizes in its listing."""
    tables = Tables(spark, data_dir)
    trips = tables.stored_trips.withColumnRenamed("file_path", FILE_COLUMN).withColumn(
        POSITION_COLUMN, F.col("row_id")
    )
    files = inventory.filter_parquet_files(tables.store_files, LISTED_STORE_FOLDER)
    return compact_rows(files, trips, new_scratch_path(spark, "compacted"))


def resize_files_to_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored trips until the files are 128 to 256 MiB on disk, and list those files."""
    return resize_folder(
        spark,
        Tables(spark, data_dir).path("stored_trips"),
        new_scratch_path(spark, "resized"),
    )


def refile_by_pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the store by pickup month, and report the lag between pickup month and source month."""
    return repartition_by_pickup_month(
        Tables(spark, data_dir).stored_trips, new_scratch_path(spark, "by-pickup-month")
    )
