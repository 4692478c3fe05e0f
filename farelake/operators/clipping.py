"""Sigma clipping: compute a mean after iteratively removing outliers until none remain.

The input is scanned once to build a histogram per group. Groups with few enough distinct values are clipped
to convergence in a single task. Larger groups run distributed iterations until they converge.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import join_lookup
from farelake.operators.unions import union_all
from farelake.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

MAX_VALUES_PER_TASK = 100_000

_RESULT_TYPES = {"rows": "bigint", "kept": "bigint", "cuts": "int", "mean": "double"}


def sigma_clipped_means(
    df: DataFrame, keys: Sequence[str], column: str, sigmas: float, margin: float
) -> DataFrame:
    """Return each group's ``rows`` and ``kept`` counts, ``cuts`` (iterations that removed values) and ``mean``.

    Each iteration removes all values farther from the mean than ``sigmas`` population standard deviations plus
    ``margin``. Keys must not be null, and values must be finite.
    """
    if sigmas < 1 or margin <= 0:
        raise ValueError(
            "clipping below one deviation, or without a margin, can remove every value"
        )
    histogram = materialize(
        df.groupBy(*keys, F.col(column).alias("value")).agg(F.count("*").alias("n"))
    )
    large_groups, large_count = materialize_with_count(
        histogram.groupBy(*keys)
        .agg(
            F.expr("count(*) AS values"),
            F.expr("sum(n) AS rows"),
            F.expr("sum(n * value) / sum(n) AS mean"),
        )
        .filter(F.col("values") > MAX_VALUES_PER_TASK)
    )
    small_histograms = join_lookup(
        histogram, large_groups.select(keys), keys, "anti", max_lookup_rows=large_count
    )
    clipped_large = _clip_by_joins(
        histogram, large_groups, large_count, keys, sigmas, margin
    )
    return union_all(
        [_clip_in_tasks(small_histograms, keys, sigmas, margin), *clipped_large]
    )


def _clip_in_tasks(
    histogram: DataFrame, keys: Sequence[str], sigmas: float, margin: float
) -> DataFrame:
    def clip_group(group: pa.Table) -> pa.Table:
        values = group["value"].to_numpy()
        counts = group["n"].to_numpy()
        row_count, iterations = counts.sum(), np.int32(0)
        while True:
            mean = np.average(values, weights=counts)
            stddev = np.sqrt(np.average((values - mean) ** 2, weights=counts))
            is_outlier = np.abs(values - mean) > sigmas * stddev + margin
            if not is_outlier.any():
                results = {
                    "rows": [row_count],
                    "kept": [counts.sum()],
                    "cuts": [iterations],
                    "mean": [mean],
                }
                return pa.table({key: group[key][:1] for key in keys} | results)
            values = values[~is_outlier]
            counts = counts[~is_outlier]
            iterations = iterations + 1

    output_types = dict(histogram.select(keys).dtypes) | _RESULT_TYPES
    return histogram.groupBy(*keys).applyInArrow(
        clip_group, ", ".join(map(" ".join, output_types.items()))
    )


def _clip_by_joins(
    histogram: DataFrame,
    groups: DataFrame,
    active_count: int,
    keys: Sequence[str],
    sigmas: float,
    margin: float,
) -> Iterator[DataFrame]:
    """Clip large groups with iterative joins. Only tails are removed, so ``low`` and ``high`` define what remains."""
    # Center the moments on the previous mean to avoid losing precision when the mean is large and the variance small.
    radius_sql = f"{sigmas!r}D * sqrt(greatest(0D, square - pow(new_mean - mean, 2))) + {margin!r}D"
    groups = groups.selectExpr(
        "*", "0 AS cuts", "double('-inf') AS low", "double('inf') AS high"
    )
    while active_count:
        stats_df = (
            join_lookup(histogram, groups, keys, "inner", max_lookup_rows=active_count)
            .filter("value BETWEEN low AND high")
            .groupBy(*keys, "rows", "cuts", "mean")
            .agg(
                F.expr("sum(n) AS kept"),
                F.expr("sum(n * value) / sum(n) AS new_mean"),
                F.expr("sum(n * pow(value - mean, 2)) / sum(n) AS square"),
                F.expr("min(value) AS lowest"),
                F.expr("max(value) AS highest"),
            )
            .withColumn("radius", F.expr(radius_sql))
            .withColumn(
                "settled",
                F.expr("lowest >= new_mean - radius AND highest <= new_mean + radius"),
            )
        )
        bounds_df = stats_df.selectExpr(
            *keys,
            "rows",
            "kept",
            "cuts + if(settled, 0, 1) AS cuts",
            "new_mean AS mean",
            "greatest(lowest, new_mean - radius) AS low",
            "least(highest, new_mean + radius) AS high",
            "settled",
        )
        updated_groups, metrics = materialize_with_metrics(
            bounds_df, unsettled=F.expr("count_if(NOT settled)")
        )
        yield updated_groups.filter("settled").select(*keys, *_RESULT_TYPES)
        groups = updated_groups.filter("NOT settled")
        active_count = metrics["unsettled"]
