"""Run one compaction pass over Parquet files: keep those in the size band, halve large ones and merge small pairs.

Each output is a partition of the target, such as ``out_name=part_0000.parquet``. It contains one file, unless it is
half of a source large enough to need several tasks. Files that need no change are copied byte for byte. Source
partitions are preserved and compacted independently, so partition pruning still works.

Source files are never modified. Outputs are staged and their row count is verified before they replace the target
folder, so an interrupted or repeated run neither loses nor duplicates rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.paths import file_name, month_in_name, numbered_file_name
from farelake.functions.sizes import DEFAULT_BAND, SizeBand
from farelake.operators.ordered import rank_within_group
from farelake.plans.files.planning import plan_compaction_pass
from farelake.plans.files.rewriting import read_footers, verify_row_count, write_files
from farelake.runtime.filesystem import Location, require_disjoint_paths
from farelake.runtime.scratch import materialize
from farelake.sources.listing import OUTPUT_COLUMN, get_base_folder, list_data_files
from farelake.sources.publishing import (
    OverwriteMode,
    publishing,
    recover,
    require_no_pending_commit,
)
from farelake.sources.store import TripStore


def compact_folder(
    spark: SparkSession, source: str, target: str, band: SizeBand = DEFAULT_BAND
) -> DataFrame:
    """Compact a folder of Parquet files by their on-disk sizes. See :func:`compact_listed_files` for the report."""
    source_dir = Location(spark, source)
    require_no_pending_commit(source_dir)
    return compact_listed_files(source_dir, list_data_files(source_dir), target, band)


def compact_store(
    store: TripStore, target: str, band: SizeBand = DEFAULT_BAND
) -> DataFrame:
    """Compact a trip store by month, regardless of its layout. The resulting store is meant for reads only."""
    return compact_listed_files(
        store.location, _list_monthly_files(store), target, band
    )


def refresh_compacted_store(
    store: TripStore, target: str, band: SizeBand = DEFAULT_BAND
) -> None:
    """Compact like :func:`compact_store`, unless the target was built from the same files and size band."""
    files = _list_monthly_files(store)
    target_dir = Location(store.spark, target)
    fingerprint = F.xxhash64(
        *files.columns, F.lit(band.min_bytes), F.lit(band.max_bytes)
    )
    marker = (
        target_dir
        / f"_made_from/{files.agg(F.hex(F.zeroifnull(F.bit_xor(fingerprint)))).first()[0]}"
    )
    recover(target_dir)
    if not marker.exists():
        compact_listed_files(store.location, files, target, band)
        marker.make_folder()


def compact_listed_files(
    source: Location, files: DataFrame, target: str, band: SizeBand = DEFAULT_BAND
) -> DataFrame:
    """Compact the files in a listing of ``folder``, relative ``file_path`` and ``size_bytes``.

    Returns one row per output: its ``folder``, ``out_no``, ``out_name``, ``action``, ``first_source`` and
    ``second_source``, plus the ``row_count`` and ``column_count`` read back from it (null if unreadable). Files with
    different schemas are not merged, and unreadable files are neither merged nor split. Such files are copied with
    the action ``refused`` and a ``reason``, and do not block compaction of the others.
    """
    require_disjoint_paths(source.spark, source.uri, target)
    files, rows_read = read_footers(files, get_base_folder(source))
    outputs = _plan_outputs(files, band)
    with publishing(source.spark, target, OverwriteMode.EVERYTHING) as staging_dir:
        written_files, rows_written = write_files(
            _jobs(outputs, band), get_base_folder(source), staging_dir
        )
        verify_row_count(rows_read, rows_written)
    output_name = F.regexp_extract(
        "file_path", rf"{OUTPUT_COLUMN}=([^/]*)/[^/]*\z", 1
    ).alias(OUTPUT_COLUMN)
    output_stats = written_files.groupBy("folder", output_name).agg(
        F.sum("rows").alias("row_count"), F.max("columns").alias("column_count")
    )
    report = outputs.select(
        "folder",
        OUTPUT_COLUMN,
        "out_no",
        "action",
        "first_source",
        "second_source",
        "reason",
    )
    return report.join(output_stats, ["folder", OUTPUT_COLUMN])


def _list_monthly_files(store: TripStore) -> DataFrame:
    store.recover()
    month_partition = F.concat(
        F.lit("source_month="), month_in_name(F.col("file_path"))
    )
    return list_data_files(store.location).withColumn(
        "folder", F.coalesce(month_partition, "folder")
    )


def _plan_outputs(files: DataFrame, band: SizeBand) -> DataFrame:
    """Join the plan to the source footers, turn refused merges and splits into copies, and renumber the outputs."""
    plan = plan_compaction_pass(files, band)
    for prefix in ("first", "second"):
        footer = F.struct(
            "rows",
            "schema",
            F.concat("file_path", F.lit(" cannot be read: "), "error").alias("fault"),
        )
        footers = files.select(
            F.col("file_path").alias(f"{prefix}_source"), footer.alias(prefix)
        )
        plan = plan.join(footers, f"{prefix}_source", "left")
    schema_mismatch = F.when(
        F.col("first.schema") != F.col("second.schema"),
        F.format_string(
            "the schemas differ: (%s) and (%s)", "first.schema", "second.schema"
        ),
    )
    reason = F.when(
        F.col("action").isin("merge", "split"),
        F.coalesce("first.fault", "second.fault", schema_mismatch),
    )
    is_refused = F.isnotnull("reason")
    sources = F.array_compact(
        F.array("first_source", F.when(is_refused, F.col("second_source")))
    )
    resolved_plan = materialize(
        plan.withColumn("reason", reason)
        .filter(~is_refused | (F.col("half") == 0))
        .withColumn("first_source", F.explode(sources))
        .withColumn("second_source", F.when(~is_refused, F.col("second_source")))
        .withColumn("action", F.when(is_refused, "refused").otherwise(F.col("action")))
        .withColumnRenamed("out_no", "planned_no")
    )
    numbered_outputs = rank_within_group(
        resolved_plan, ["folder"], ["planned_no", "first_source"], "out_no"
    )
    return numbered_outputs.withColumn(
        OUTPUT_COLUMN, numbered_file_name(F.col("out_no"))
    )


def _jobs(outputs: DataFrame, band: SizeBand) -> DataFrame:
    """Build one write job per file. An output gets as many files as needed to keep each within the size band."""
    base_rows_sql = "if(action = 'split', first.rows div 2, first.rows)"
    row_ranges_sql = """filter(array(
        struct(first_source AS file_path, start + length * piece div pieces AS first_row,
               start + length * (piece + 1) div pieces AS stop_row),
        struct(second_source AS file_path, 0L AS first_row, second.rows AS stop_row)
    ), stretch -> stretch.file_path IS NOT NULL)"""
    name = F.coalesce(
        file_name(F.col("copy")), F.format_string("part-%05d.snappy.parquet", "piece")
    )
    path = F.concat_ws(
        "/",
        F.nullif("folder", F.lit("")),
        F.concat(F.lit(f"{OUTPUT_COLUMN}="), OUTPUT_COLUMN),
        name,
    )
    return (
        outputs.selectExpr(
            "*",
            "if(action IN ('merge', 'split'), NULL, first_source) AS copy",
            f"half * {base_rows_sql} AS start",
            f"{base_rows_sql} + half * (first.rows % 2) AS length",
            f"if(action = 'split', ceil(planned_bytes / {band.max_bytes}), 1) AS pieces",
        )
        .withColumn("pieces", F.expr("greatest(least(pieces, length), 1)"))
        .withColumn("piece", F.expr("explode(sequence(0L, pieces - 1))"))
        .select(
            "folder",
            path.alias("file_path"),
            "copy",
            F.expr(row_ranges_sql).alias("stretches"),
        )
    )
