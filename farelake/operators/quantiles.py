"""Exact quantiles per group.

Spark's ``percentile`` buffers all distinct values of a group in the memory of one task. This operator
builds a histogram first and computes cumulative counts in parallel, so a group may be as large as the table.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.ordered import add_running_sums
from farelake.runtime.scratch import materialize


class Quantile(NamedTuple):
    """The value at position ``share * (n - 1)`` among a column's ``n`` sorted values."""

    column: str
    share: float


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Quantile], count_as: str
) -> DataFrame:
    """Return one row per group with its keys, row count and each named quantile, linearly interpolated.

    The quantile columns must not contain nulls.
    """
    columns = list(dict.fromkeys(quantile.column for quantile in quantiles.values()))
    values = F.array(*[F.col(column).cast("double") for column in columns])
    # Materialize the histogram so that hot key detection does not rescan the input.
    histogram = materialize(
        df.select(*keys, F.posexplode(values).alias("_column", "_value"))
        .groupBy(*keys, "_column", "_value")
        .agg(F.count("*").alias("_rows"))
    )
    ranked = add_running_sums(histogram, [*keys, "_column"], ["_value"], ["_rows"])
    return ranked.groupBy(*keys).agg(
        F.max("_rows_total").alias(count_as),
        *[
            _interpolate(columns.index(quantile.column), quantile.share).alias(name)
            for name, quantile in quantiles.items()
        ],
    )


def _interpolate(column_index: int, probability: float) -> Column:
    """Interpolate between adjacent ranks. The value at a rank is the largest that starts at or before it."""
    position = f"{probability!r}D * (_rows_total - 1)"
    lower = f"max(if(_column = {column_index} AND _rows_before <= floor({position}), _value, NULL))"
    upper = f"max(if(_column = {column_index} AND _rows_before <= ceil({position}), _value, NULL))"
    fraction = f"max({position} - floor({position}))"
    # The first branch prevents infinite bounds from producing NaN.
    return F.expr(
        f"""CASE WHEN {lower} = {upper} OR {lower} = double('-inf') THEN {lower}
                 ELSE {lower} + {fraction} * ({upper} - {lower}) END"""
    )
