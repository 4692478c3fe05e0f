"""Helpers for running this package's array code in Spark tasks with bounded memory and disk usage."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import unique_column_name
from farelake.llm.support.texts import BLOCK_BYTES, block_slices
from farelake.runtime.scratch import materialize
from farelake.runtime.session import session_settings
from farelake.runtime.workers import ship_package

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    ship_package(spark)


def block_udf(
    func: Callable[..., pa.Array], return_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on blocks of about ``block_bytes``, measured on the first column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in block_slices(columns[0], block_bytes):
                yield func(*[column[row_slice] for column in columns])

    # Mark as nondeterministic so a filter on the result is not pushed down, which would evaluate the UDF twice.
    udf = F.arrow_udf(apply, return_type).asNondeterministic()
    return lambda *columns: udf(
        F.struct(*[column.alias(f"c{i}") for i, column in enumerate(columns)])
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    prepare_workers(df.sparkSession)
    temp_name = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.fieldNames()
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch storage and clean up its upstream shuffle files."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
