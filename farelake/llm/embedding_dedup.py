"""Exact cosine similarity self-join with pivot-based partitioning.

For unit vectors, a cosine threshold is equivalent to a Euclidean search radius (``reach``). Each vector is
assigned a *home* cell at its nearest pivot: the *core* cell if it lies within half the radius, otherwise the
*outer* cell. It is also replicated to other cells where the triangle inequality cannot rule out a match.
Replication between two cells is one-way, so each pair is seen once and the cells are joined independently.

All members of a core are within the radius of each other, so their links are counted without comparisons.
Pivots are chosen in dense regions, which keeps the cost of a large near-duplicate cluster linear in its size.
Identical vectors are deduplicated before the join, and cells too large for one task are split into tiles.

Pruning effectiveness depends on the data. Uniformly distributed high-dimensional vectors allow little
pruning, so an exact join has to compute most dot products.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.support.arrays import label_components
from farelake.llm.support.keys import KeyedTable
from farelake.llm.support.tasks import materialize_to_scratch
from farelake.operators.components import connected_components
from farelake.operators.joins import join_lookup, join_skewed

MAX_PIVOTS = 1024
PIVOT_SAMPLE = 2048
# Approximate number of vector elements on each side of a tile.
TILE_VALUES = 1 << 19

# Well above the rounding error of a cosine or distance. Widens the candidate search, never the threshold.
_TOLERANCE = 1e-6
_ROWS_PER_BATCH = 128


def group_similar_vectors(vectors: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """Link ``vec_id``, ``embedding`` rows whose double-precision cosine similarity is at least ``min_cosine``.

    Returns the input rows with ``n_links`` (the number of other rows linked directly), ``component_id`` (the
    lowest id in the row's connected component) and ``kept``, which is true for exactly one row with that id.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Neither are
    vectors of different dimensions. Duplicate rows are linked like any other identical vectors. Pivots are
    chosen from a sample of :data:`PIVOT_SAMPLE` vectors; they affect performance but not the result.
    """
    if not -1 < min_cosine <= 1:
        raise ValueError("the cosine must be above -1 and at most 1")
    keyed = KeyedTable.of(vectors, "vec_id")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    keyed_vectors = keyed.select(vector=F.when(is_valid, F.col("embedding")))
    distinct = materialize_to_scratch(
        keyed_vectors.dropna()
        .groupBy("vector")
        .agg(F.min("key").alias("node"), F.count("*").alias("copies"))
    )

    pivots = _choose_pivots(distinct, math.sqrt(2 - 2 * min_cosine))
    assignments = materialize_to_scratch(
        distinct.mapInArrow(
            pivots.place, "node long, copies long, width int, cell int, home boolean"
        )
    )
    tile_links = (
        _build_tiles(assignments)
        .join(distinct.select("node", "vector").hint("shuffle_hash"), "node")
        .groupBy("width", "cell", "first_part", "second_part")
        .applyInArrow(
            lambda tile: _join_tile(tile, min_cosine),
            "node long, links long, root long",
        )
    )
    all_links = materialize_to_scratch(
        tile_links.unionByName(_link_within_cores(assignments))
    )

    components = connected_components(
        all_links.select(F.col("node").alias("src"), F.col("root").alias("dst"))
    )
    nodes = (
        distinct.join(
            all_links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node", "left")
        .select(
            "vector",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    members = join_skewed(keyed_vectors, nodes, ["vector"]).select(
        "key",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("component", "key").alias("component"),
    )
    return keyed.attach(keyed.name_components(members))


@dataclass(frozen=True)
class Pivots:
    """A pivot-based partitioner. Pivot ``i`` owns outer cell ``2 * i`` and core cell ``2 * i + 1``."""

    directions: np.ndarray
    reach: float

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row for each vector's home cell and one for every cell it is replicated to."""
        for batch in batches:
            widths = pc.list_value_length(batch["vector"])
            for width in widths.unique().to_pylist():
                same_width = pa.table(batch.filter(pc.equal(widths, width)))
                for chunk in same_width.to_batches(8 * _ROWS_PER_BATCH):
                    home_cell, cell_mask = self._cells(
                        _l2_normalise(_to_matrix(chunk["vector"]))
                    )
                    row, cell = np.nonzero(cell_mask)
                    cell_columns = {
                        "width": np.full(len(row), width, np.int32),
                        "cell": cell.astype(np.int32),
                    }
                    node_columns = {
                        name: chunk[name].take(row) for name in ("node", "copies")
                    }
                    yield pa.record_batch(
                        node_columns | cell_columns | {"home": cell == home_cell[row]}
                    )

    def _cells(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pivots = _fit(self.directions, unit_vectors.shape[1])
        cosine = unit_vectors @ pivots.T
        distance = _cosine_to_euclidean(cosine)
        nearest = cosine.argmax(axis=1, keepdims=True)
        pivot_ids = np.arange(len(pivots))
        nearest_distance = distance.min(axis=1, keepdims=True)
        in_core = nearest_distance <= self.reach / 2 - _TOLERANCE
        can_replicate = (nearest != pivot_ids) & (
            (nearest < pivot_ids) == ((nearest + pivot_ids) % 2 == 0)
        )

        # A match assigned to another pivot is no farther from that pivot than from this vector's pivot.
        near_outer = distance <= nearest_distance + 2 * self.reach + _TOLERANCE
        # It also lies beyond the hyperplane bisecting the two pivots, so that plane must be within the radius.
        pivot_distance = _cosine_to_euclidean(pivots[nearest[:, 0]] @ pivots.T)
        near_outer &= (
            cosine.max(axis=1, keepdims=True) - cosine
            <= self.reach * pivot_distance + _TOLERANCE
        )
        near_core = distance <= 1.5 * self.reach + _TOLERANCE

        cell_mask = np.stack(
            [
                near_outer & ~in_core & can_replicate,
                near_core & (~in_core | can_replicate),
            ],
            axis=2,
        ).reshape(len(unit_vectors), -1)
        home_cell = (2 * nearest + in_core)[:, 0]
        cell_mask[np.arange(len(unit_vectors)), home_cell] = True
        return home_cell, cell_mask


def _choose_pivots(distinct: DataFrame, reach: float) -> Pivots:
    """Greedily select sampled vectors more than ``reach`` apart, preferring those with the most close neighbours."""
    sample = [
        row.vector for row in distinct.orderBy(F.xxhash64("node")).take(PIVOT_SAMPLE)
    ] or [[1.0]]
    width = int(np.median([len(vector) for vector in sample]))
    unit_vectors = np.concatenate(
        [_fit(np.array([vector], np.float64), width) for vector in sample]
    )
    distance = _cosine_to_euclidean(unit_vectors @ unit_vectors.T)
    target_count = min(MAX_PIVOTS, max(8, math.isqrt(distinct.count()) // 16))
    selected: list[int] = []
    for candidate in np.argsort(-(distance <= reach / 2).sum(axis=1), kind="stable"):
        if (
            len(selected) < target_count
            and (distance[candidate, selected] > reach).all()
        ):
            selected.append(candidate)
    return Pivots(unit_vectors[selected], reach)


def _build_tiles(assignments: DataFrame) -> DataFrame:
    """Hash-partition each cell's home vectors and replicas separately, then pair up the partitions to compare."""
    cell_keys = ["width", "cell"]
    is_home = F.col("home")
    part_counts = assignments.groupBy(*cell_keys).agg(
        F.ceil(F.count_if(is_home) * F.col("width") / TILE_VALUES).alias("homes"),
        F.ceil(F.count_if(~is_home) * F.col("width") / TILE_VALUES).alias("visits"),
    )
    home_parts = F.col("homes")
    replica_parts = F.col("visits")
    node_hash = F.xxhash64("node")
    start = F.when(is_home & (F.col("cell") % 2 == 1), home_parts).otherwise(0)
    stop = F.when(is_home, home_parts + replica_parts).otherwise(home_parts)
    return (
        join_lookup(assignments, materialize_to_scratch(part_counts), cell_keys)
        .filter(start < stop)
        .withColumn(
            "part",
            F.when(is_home, F.pmod(node_hash, home_parts)).otherwise(
                home_parts + F.pmod(node_hash, replica_parts)
            ),
        )
        .withColumn("other", F.explode(F.sequence(start, stop - 1)))
        .withColumns(
            {
                "first_part": F.least("part", "other"),
                "second_part": F.greatest("part", "other"),
            }
        )
        .select("node", "copies", *cell_keys, "part", "first_part", "second_part")
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked vector's number of ``links`` in the tile and the lowest node in its local component."""
    tile = tile.sort_by("node")
    node, copies, part = (tile[name].to_numpy() for name in ("node", "copies", "part"))
    left, right = (
        np.flatnonzero(part == tile[name][0].as_py())
        for name in ("first_part", "second_part")
    )
    matrix = _to_matrix(tile["vector"].combine_chunks())
    sq_norms = np.square(matrix).sum(axis=1)
    unit_vectors = _l2_normalise(matrix)
    targets = unit_vectors[right].T
    links = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    for rows in np.split(left, range(_ROWS_PER_BATCH, len(left), _ROWS_PER_BATCH)):
        cosines = (unit_vectors[rows] @ targets).ravel()
        candidates = np.flatnonzero(cosines >= min_cosine - _TOLERANCE)
        if not len(candidates):
            continue
        src = rows[candidates // len(right)]
        dst = right[candidates % len(right)]
        cosines = cosines[candidates]
        # Recompute cosines near the threshold so that rounding from normalisation cannot change the result.
        borderline = cosines < min_cosine + _TOLERANCE
        i, j = src[borderline], dst[borderline]
        cosines[borderline] = (matrix[i] * matrix[j]).sum(axis=1) / np.sqrt(
            sq_norms[i] * sq_norms[j]
        )
        is_linked = (cosines >= min_cosine) & ((src < dst) | (part[src] != part[dst]))
        src, dst = src[is_linked], dst[is_linked]
        np.add.at(links, src, copies[dst])
        np.add.at(links, dst, copies[src])
        root = label_components(len(tile), root[src], root[dst])[root]
    return pa.table({"node": node, "links": links, "root": node[root]}).filter(
        links > 0
    )


def _link_within_cores(assignments: DataFrame) -> DataFrame:
    members = assignments.filter(F.col("home") & (F.col("cell") % 2 == 1))
    cores = members.groupBy("width", "cell").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    links = (F.col("total") - F.col("copies")).alias("links")
    return join_lookup(members, cores, ["width", "cell"]).select("node", links, "root")


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return _rescale_rows(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which prevents overflow when squaring and adds no rounding error."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _fit(directions: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``width`` and normalise them. Any unit vector is a valid pivot."""
    resized = np.pad(
        directions[:, :width], [(0, 0), (0, max(0, width - directions.shape[1]))]
    )
    resized[~resized.any(axis=1)] = 1
    return _l2_normalise(_rescale_rows(resized))


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))
