"""Rewrite a table until all but one of its files have an on-disk size within the size band.

Files already in the band are copied byte for byte. For the others, the compression ratio is only known after
writing. Each pass therefore concatenates the out-of-band files, splits them into chunks targeting the middle
of the band, writes the chunks and measures the result. Row order is preserved, so the size estimate is usually
close. Files are only merged with others in the same partition and with the same schema.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.errors import NotConvergedError
from farelake.functions.numbers import clamp
from farelake.functions.paths import PARQUET_SUFFIX
from farelake.functions.sizes import DEFAULT_BAND, SizeBand
from farelake.operators.joins import join_lookup
from farelake.operators.ordered import add_running_sums
from farelake.operators.unions import union_all
from farelake.plans.files.rewriting import (
    move_files,
    read_footers,
    verify_row_count,
    write_files,
)
from farelake.runtime.filesystem import Location, require_disjoint_paths
from farelake.runtime.scratch import materialize_with_metrics
from farelake.sources.listing import get_base_folder, list_data_files
from farelake.sources.publishing import (
    OverwriteMode,
    publishing,
    require_no_pending_commit,
)

_MERGE_KEYS = ["folder", "schema"]


def resize_folder(
    spark: SparkSession, source: str, target: str, band: SizeBand = DEFAULT_BAND
) -> DataFrame:
    """Publish the source rows to ``target`` in files within the size band; one per partition may stay smaller.

    Returns each file's ``file_name``, measured ``size_bytes``, ``size_class``, ``row_count`` and the ``pass_no``
    that wrote it (0 for a copy). Unreadable files are also copied, and files with no rows are skipped.
    The source is not modified.
    """
    require_disjoint_paths(spark, source, target)
    require_no_pending_commit(source_dir := Location(spark, source))
    files, rows_read = read_footers(
        list_data_files(source_dir), get_base_folder(source_dir)
    )
    files = files.filter(~F.col("rows").eqNullSafe(0))
    with publishing(spark, target, OverwriteMode.EVERYTHING) as staging_dir:
        staged_files = union_all(
            _resize_until_stable(files, get_base_folder(source_dir), staging_dir, band)
        )
        outputs, write_metrics = materialize_with_metrics(
            staged_files, rows=F.sum("rows")
        )
        verify_row_count(rows_read, write_metrics["rows"] or 0)
    return outputs.select(
        F.col("file_path").alias("file_name"),
        "size_bytes",
        band.classify(F.col("size_bytes")).alias("size_class"),
        F.col("rows").alias("row_count"),
        "pass_no",
    )


def _resize_until_stable(
    files: DataFrame, source_dir: Location, staging_dir: Location, band: SizeBand
) -> Iterator[DataFrame]:
    """Resize files until convergence, yielding each pass's final files once they are in ``staging_dir``."""
    needs_resize = F.col("misfit")
    seen_states = set()
    for pass_no in count():
        files, metrics = materialize_with_metrics(
            _flag_files_to_resize(files, band),
            fitting=F.count_if(~needs_resize),
            files=F.count_if(needs_resize),
            rows=F.sum(F.when(needs_resize, F.col("rows"))),
            bytes=F.sum(F.when(needs_resize, F.col("size_bytes"))),
        )
        final_files = files.filter(~needs_resize).drop("misfit")
        if pass_no:
            move_files(final_files, metrics["fitting"], source_dir, staging_dir)
        else:
            copy_jobs = final_files.select(
                "folder", _path(0, F.md5("file_path")), F.col("file_path").alias("copy")
            )
            final_files, _ = write_files(copy_jobs, source_dir, staging_dir)
        yield final_files.withColumn("pass_no", F.lit(pass_no))

        if not metrics["files"]:
            return
        # A pass depends only on its input files, so a repeated state means the loop will never converge.
        if (
            state := (metrics["files"], metrics["rows"], metrics["bytes"])
        ) in seen_states:
            raise NotConvergedError(
                f"{metrics['files']} files stay outside {band} however they are cut"
            )
        seen_states.add(state)
        pass_dir = staging_dir.parent / f"pass-{pass_no + 1}"
        files, _ = write_files(
            _plan_resize_jobs(files.filter(needs_resize), band, pass_no + 1),
            source_dir,
            pass_dir,
        )
        source_dir = pass_dir


def _flag_files_to_resize(files: DataFrame, band: SizeBand) -> DataFrame:
    """Flag readable out-of-band files as ``misfit``, except small files with nothing to merge with."""
    size = F.col("size_bytes")
    is_out_of_band = band.classify(size) != "ok"
    merge_groups = (
        files.filter(is_out_of_band)
        .groupBy(*_MERGE_KEYS)
        .agg((F.count("*") > 1).alias("has_company"))
    )
    needs_resize = (
        is_out_of_band
        & F.isnotnull("schema")
        & (band.is_large(size) | F.col("has_company"))
    )
    return join_lookup(files, merge_groups, _MERGE_KEYS).select(
        *files.columns, needs_resize.alias("misfit")
    )


def _plan_resize_jobs(files: DataFrame, band: SizeBand, pass_no: int) -> DataFrame:
    """Build one write job per chunk of bytes, listing the source row ranges that fall in it."""
    size, offset, total = map(
        F.col, ("size_bytes", "size_bytes_before", "size_bytes_total")
    )
    chunk_size = F.when(total <= band.max_bytes, total).otherwise(
        (band.min_bytes + band.max_bytes) // 2
    )

    def estimate_start_row(chunk_index: Column) -> Column:
        return F.floor(
            clamp((chunk_index * chunk_size - offset) / size, 0.0, 1.0) * F.col("rows")
        )

    label = F.format_string("%s_%06d", F.left(F.md5("schema"), F.lit(12)), "stretch")
    return (
        add_running_sums(files, _MERGE_KEYS, ["file_path"], ["size_bytes"])
        .withColumn(
            "stretch",
            F.explode(
                F.sequence(
                    F.floor(offset / chunk_size),
                    F.floor((offset + size - 1) / chunk_size),
                )
            ),
        )
        .withColumns(
            {
                "first_row": estimate_start_row(F.col("stretch")),
                "stop_row": estimate_start_row(F.col("stretch") + 1),
            }
        )
        .filter("first_row < stop_row")
        .groupBy(*_MERGE_KEYS, "stretch")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("file_path", "first_row", "stop_row"))
            ).alias("stretches")
        )
        .select(
            "folder",
            _path(pass_no, label),
            F.lit(None).cast("string").alias("copy"),
            "stretches",
        )
    )


def _path(pass_no: int, label: Column) -> Column:
    name = F.concat(F.lit(f"part_p{pass_no}_"), label, F.lit(PARQUET_SUFFIX))
    return F.concat_ws("/", F.nullif("folder", F.lit("")), name).alias("file_path")
