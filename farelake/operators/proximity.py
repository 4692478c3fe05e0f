"""Single-linkage clustering on two integer coordinates, without pairwise comparisons.

Points are assigned to a square grid whose cell size is the maximum distance. All points in a cell are linked,
and other links can only involve the eight adjacent cells. One sorted sweep over the distinct points of two
adjacent cells determines whether they contain a linked pair. Groups are the connected components of the cells.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.numbers import floor_div
from farelake.operators.components import connected_components
from farelake.operators.joins import join_lookup
from farelake.operators.ordered import (
    PrecedingAggregate,
    GroupAggregate,
    add_ordered_aggregates,
)
from farelake.operators.skew import KEY_HASH, find_hot_keys, sample_rows
from farelake.runtime.scratch import materialize, materialize_with_count

# Adjacency is symmetric, so four of the eight directions cover every pair of neighbouring cells.
_DIRECTIONS = ((1, 0), (0, 1), (1, 1), (1, -1))
_BUCKET_WIDTH_FACTOR = 240


def group_by_proximity(
    df: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Cluster nearby rows of a table with a unique ``id``, ``keys``, ``x`` and ``y``.

    Two rows are linked if their keys are equal and both coordinates differ by at most ``max_distance``.
    Returns ``id``, ``group_id`` (the group's lowest id) and ``group_size`` for rows that have a link.
    """
    point_cols = [*keys, "x", "y"]
    cell_cols = {
        "cell_x": floor_div(F.col("x"), max_distance),
        "cell_y": floor_div(F.col("y"), max_distance),
    }
    points, point_count = materialize_with_count(
        _find_candidate_points(df, keys, max_distance).withColumns(cell_cols)
    )
    candidates = materialize(
        add_ordered_aggregates(
            points, [*keys, *cell_cols], ["id"], {"node": GroupAggregate("min", "id")}
        )
    )

    components = connected_components(_build_cell_edges(candidates, keys, max_distance))
    grouped = join_lookup(
        candidates, components, ["node"], max_lookup_rows=point_count
    ).select(*point_cols, "copies", F.coalesce("component", "node").alias("group_id"))
    group_sizes = (
        grouped.groupBy("group_id")
        .agg(F.sum("copies").alias("group_size"))
        .filter("group_size > 1")
    )
    linked_points = materialize(
        join_lookup(
            grouped, group_sizes, ["group_id"], "inner", max_lookup_rows=point_count
        )
    )
    members = join_lookup(
        df, linked_points, point_cols, "inner", max_lookup_rows=point_count
    )
    return members.select("id", "group_id", "group_size")


def _find_candidate_points(
    df: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Deduplicate points and prune singletons with no neighbour within ``max_distance`` in ``x`` (most points)."""
    bucket_width = max_distance * _BUCKET_WIDTH_FACTOR
    x = F.col("x")
    points = df.groupBy(*keys, "x", "y").agg(
        F.count("*").alias("copies"), F.min("id").alias("id")
    )
    # Points in a hot bucket skip pruning, and each gets its own window partition to avoid skew.
    bucket_hash = F.xxhash64(*keys, floor_div(x, bucket_width))
    is_hot = F.lit(False)
    if (
        hot_keys := find_hot_keys(
            sample_rows(df).select(*keys, "x", "y").distinct(), bucket_hash
        )
    ) is not None:
        points = points.join(hot_keys, bucket_hash == F.col(KEY_HASH), "left")
        is_hot = F.isnotnull(KEY_HASH)
    # Hash collisions between buckets are harmless: they only retain a few extra candidates.
    window = Window.partitionBy(
        F.when(is_hot, F.col("id")).otherwise(bucket_hash)
    ).orderBy("x")
    has_neighbour = (x - F.lag("x").over(window) <= max_distance) | (
        F.lead("x").over(window) - x <= max_distance
    )
    near_boundary = floor_div(x - max_distance, bucket_width) != floor_div(
        x + max_distance, bucket_width
    )
    return (
        points.withColumn(
            "possible", is_hot | (F.col("copies") > 1) | near_boundary | has_neighbour
        )
        .filter("possible")
        .select(*keys, "x", "y", "copies", "id")
    )


def _build_cell_edges(
    points: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Build edges between adjacent cells that contain a linked pair of points.

    ``u`` and ``v`` are a point's offsets from its cell's origin, multiplied by the direction. A point in the far
    cell is within ``max_distance`` of one in the near cell if and only if neither of its offsets is greater.
    """
    direction_structs = ", ".join(
        f"named_struct('dx', {dx}, 'dy', {dy}, 'far', {far})"
        for dx, dy in _DIRECTIONS
        for far in (0, 1)
    )
    offsets = points.selectExpr("*", f"inline(array({direction_structs}))").selectExpr(
        *keys,
        "id",
        "node",
        "dx",
        "dy",
        "far = 0 AS is_near",
        "cell_x - far * dx AS near_x",
        "cell_y - far * dy AS near_y",
        f"dx * pmod(x, {max_distance}) AS u",
        f"dy * pmod(y, {max_distance}) AS v",
    )
    with_running_min = add_ordered_aggregates(
        offsets.withColumn("far_point", F.expr("if(is_near, NULL, struct(v, node))")),
        [*keys, "near_x", "near_y", "dx", "dy"],
        ["u", "is_near", "id"],
        {"best": PrecedingAggregate("min", "far_point")},
    )
    return with_running_min.filter("is_near AND best.v <= v").selectExpr(
        "node AS src", "best.node AS dst"
    )
