"""Run one compaction pass over a table whose rows record their source file, such as an export of a store.

There are no files to copy here, so every row is routed to its output. The plan and layout match
:mod:`~farelake.plans.files.compaction`: one partition such as ``out_name=part_0000.parquet`` per output, even an empty
one. Outputs are verified against the input by row count and checksum before they replace the target folder.
"""

from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.errors import VerificationError
from farelake.functions.columns import hashable
from farelake.functions.paths import numbered_file_name
from farelake.functions.sizes import DEFAULT_BAND, SizeBand
from farelake.operators.joins import join_lookup
from farelake.operators.ordered import rank_within_group
from farelake.plans.files.planning import plan_compaction_pass
from farelake.runtime.filesystem import Location
from farelake.runtime.scratch import materialize, materialize_with_metrics
from farelake.runtime.workers import Record, flat_map_records, open_folder
from farelake.sources.listing import OUTPUT_COLUMN
from farelake.sources.parquet_folder import (
    FILE_COLUMN,
    POSITION_COLUMN,
    get_data_schema,
)
from farelake.sources.publishing import OverwriteMode, publishing, write_parquet

# Approximate size of one trip column value in Snappy-compressed Parquet.
_BYTES_PER_VALUE = 2
_HAS_GAPS = "last_position - (rows - 1) != first_position"


def compact_rows(
    files: DataFrame, placed_rows: DataFrame, target: str, band: SizeBand = DEFAULT_BAND
) -> DataFrame:
    """Compact the rows of the listed ``files``, all from one ``folder``, into numbered outputs at ``target``.

    Returns one row per output with its sources, plus the ``row_count`` and ``tip_sum`` read back from it.
    """
    spark = files.sparkSession
    schema = get_data_schema(placed_rows)
    control_totals = {
        "rows": F.sum("rows"),
        "checksum": F.sum(F.col("checksum").cast("decimal(38,0)")),
    }
    plan = materialize(
        plan_compaction_pass(files, band).withColumn(
            OUTPUT_COLUMN, numbered_file_name(F.col("out_no"))
        )
    )
    position_bounds = F.min(POSITION_COLUMN).alias("first_position"), F.max(
        POSITION_COLUMN
    ).alias("last_position")
    # Compute the expected totals independently of the plan, so verification can catch a faulty plan.
    file_stats, read_metrics = materialize_with_metrics(
        placed_rows.groupBy(F.col(FILE_COLUMN).alias("file_path"))
        .agg(*_build_count_and_checksum(schema), *position_bounds)
        .join(files, "file_path", "semi"),
        **control_totals,
        with_gaps=F.count_if(F.expr(_HAS_GAPS)),
    )
    routes = _map_sources_to_outputs(
        plan, file_stats, placed_rows, band, any_gaps=bool(read_metrics["with_gaps"])
    )

    with publishing(spark, target, OverwriteMode.EVERYTHING) as staging_dir:
        write_parquet(
            _routed(placed_rows, routes), staging_dir, partition_by=[OUTPUT_COLUMN]
        )
        staged_rows = spark.read.schema(
            StructType(list(schema)).add(OUTPUT_COLUMN, "string")
        ).parquet(staging_dir.pattern)
        output_stats = staged_rows.groupBy(OUTPUT_COLUMN).agg(
            *_build_count_and_checksum(schema), F.sum("tip_amount").alias("tip_sum")
        )
        outputs, write_metrics = materialize_with_metrics(
            plan.join(output_stats, OUTPUT_COLUMN, "left"),
            **control_totals,
            empty=F.count_if(F.isnull("rows")),
        )
        if any(
            read_metrics[metric] != write_metrics[metric] for metric in control_totals
        ):
            raise VerificationError(f"read {read_metrics} but wrote {write_metrics}")
        if write_metrics["empty"]:
            _write_empty_outputs(
                outputs.where(F.isnull("rows")),
                write_metrics["empty"],
                schema,
                staging_dir,
            )
    metric_columns = F.zeroifnull("rows").alias("row_count"), F.zeroifnull(
        "tip_sum"
    ).alias("tip_sum")
    return outputs.select(
        OUTPUT_COLUMN, "action", "first_source", "second_source", *metric_columns
    )


def _build_count_and_checksum(schema: StructType) -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.sum(F.hash(*map(hashable, schema))).alias("checksum"),
    ]


def _map_sources_to_outputs(
    plan: DataFrame,
    file_stats: DataFrame,
    placed_rows: DataFrame,
    band: SizeBand,
    any_gaps: bool,
) -> DataFrame:
    """Map each source file to its first output, the number of tasks per output, and its split position.

    The split position is computed directly when row positions are contiguous; only files with gaps need ranking.
    """
    sources = (
        plan.where("half = 0")
        .selectExpr(
            "*",
            "posexplode(array(first_source, second_source)) AS (source_no, file_path)",
        )
        .join(file_stats, "file_path")
    )
    midpoint = F.expr("if(action = 'split', first_position + rows div 2, NULL)")
    if any_gaps:
        files_with_gaps = sources.where(f"action = 'split' AND {_HAS_GAPS}").select(
            F.col("file_path").alias(FILE_COLUMN)
        )
        positions = join_lookup(
            placed_rows.select(FILE_COLUMN, POSITION_COLUMN),
            files_with_gaps,
            [FILE_COLUMN],
            "semi",
        )
        midpoints = rank_within_group(
            positions, [FILE_COLUMN], [POSITION_COLUMN], "place"
        ).where("place = group_size div 2")
        sources = materialize(
            sources.join(midpoints, F.col("file_path") == F.col(FILE_COLUMN), "left")
        )
        midpoint = F.coalesce(POSITION_COLUMN, midpoint)
    # The listing may be stale, so also estimate the output size from the row count.
    row_bytes = _BYTES_PER_VALUE * len(get_data_schema(placed_rows))
    size_sql = (
        f"greatest(planned_bytes, {row_bytes} * rows div if(action = 'split', 2, 1), 1)"
    )
    routes = sources.select(
        "file_path",
        "source_no",
        "out_no",
        F.expr(f"ceil({size_sql} / {band.max_bytes})"),
        midpoint,
    )
    return routes.toDF(FILE_COLUMN, "_source_no", "_out_no", "_tasks", "_middle")


def _routed(placed_rows: DataFrame, routes: DataFrame) -> DataFrame:
    """Assign each row to its output, keeping row order to preserve compression and column statistics."""
    return (
        join_lookup(placed_rows, routes, [FILE_COLUMN], "inner")
        .withColumn(
            "_out_no", F.expr(f"_out_no + if({POSITION_COLUMN} >= _middle, 1, 0)")
        )
        .repartition("_out_no", F.expr(f"pmod(hash({POSITION_COLUMN}), _tasks)"))
        .withColumn(OUTPUT_COLUMN, numbered_file_name(F.col("_out_no")))
        .sortWithinPartitions(OUTPUT_COLUMN, "_source_no", POSITION_COLUMN)
        .drop(POSITION_COLUMN, *routes.columns)
    )


def _write_empty_outputs(
    outputs: DataFrame, count: int, schema: StructType, target: Location
) -> None:
    """Write an empty Parquet file per output, since Spark's writer does not create empty partitions."""
    uri = target.uri
    empty_table = to_arrow_schema(schema).empty_table()

    def write_empty_partition(output: Record) -> Sequence[Record]:
        fs = open_folder(uri)
        partition = f"{OUTPUT_COLUMN}={output[OUTPUT_COLUMN]}"
        fs.create_dir(partition)
        pq.write_table(
            empty_table, f"{partition}/part-00000.snappy.parquet", filesystem=fs
        )
        return ()

    flat_map_records(
        outputs.select(OUTPUT_COLUMN),
        count,
        write_empty_partition,
        f"{OUTPUT_COLUMN} string",
    ).collect()
