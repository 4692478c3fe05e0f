"""Statistics for many columns in one scan, returned as one row per column."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField


def per_column(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    build_metrics: Callable[[StructField], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per group and ``column_name``, with that column's aggregates from ``build_metrics``."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[
                metric.alias(metric_name)
                for metric_name, metric in build_metrics(df.schema[name]).items()
            ],
        )
        for name in columns
    ]
    return (
        df.groupBy(*keys)
        .agg(F.array(*column_stats).alias("_entries"))
        .select(*keys, F.inline("_entries"))
    )


def first_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``row_number_col``.

    Spark applies the limit inside every task before the shuffle, so large groups are not shuffled in full.
    """
    numbered = df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
    )
    return numbered.filter(F.col(row_number_col) <= limit)
