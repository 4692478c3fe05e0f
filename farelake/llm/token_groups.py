"""Encode the groups of the token-group matrix and compare them to find similar sets.

An encoded group holds the sorted ``union`` of its members' tokens and a ``members`` bitmap with one bit per
(token, member) pair. Similar sets share most tokens, so a group is only slightly larger than a single set.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.support.arrays import (
    label_components,
    lengths_to_offsets,
    to_lists,
    to_structs,
)
from farelake.llm.support.tasks import with_struct_fields

_TOKENS_PER_BATCH = 8192

Numbers = TypeVar("Numbers", Column, np.ndarray)


def are_similar(
    overlap: Numbers, size: Numbers, other_size: Numbers, percent: int
) -> Numbers:
    """Check whether the Jaccard similarity of two sets is at least ``percent``, using exact arithmetic."""
    return 100 * overlap >= percent * (size + other_size - overlap)


def encode_groups(groups: DataFrame) -> DataFrame:
    """Replace ``sets`` (structs of ``side``, ``size``, ``tokens`` and ``probes``) with the encoded group columns."""
    encode_udf = F.arrow_udf(_encode, "union array<long>, members binary")
    summary_cols = {
        "sides": F.col("sets.side"),
        "sizes": F.col("sets.size"),
        "probes": F.array_distinct(F.flatten("sets.probes")),
    }
    return with_struct_fields(
        groups.withColumns(summary_cols), encode_udf("sets.tokens")
    ).drop("sets")


def open_groups(groups: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Return edges (``src``, ``dst``) connecting the similar sets of each (``asker``, ``holder``) group id pair.

    Edge endpoints are ``side`` values. Each pair yields only the edges needed for a spanning forest.
    """

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _find_links(_Group.of(query), _Group.of(candidate), percent)
                for query, candidate in zip(batch["asker"], batch["holder"])
            ]
            src, dst = np.concatenate(edges, axis=1)
            yield pa.record_batch({"src": src, "dst": dst})

    for role in ("asker", "holder"):
        encoded_df = groups.select(
            F.col("id").alias(role),
            F.struct("sides", "sizes", "union", "members").alias("stored"),
        )
        pairs = (
            pairs.join(encoded_df, role)
            .withColumn(role, F.col("stored"))
            .drop("stored")
        )
    return pairs.mapInArrow(compare_groups, "src long, dst long")


@dataclass(frozen=True)
class _Group:
    sides: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, encoded: pa.StructScalar) -> Self:
        sides, sizes, union = (
            encoded[name].values.to_numpy() for name in ("sides", "sizes", "union")
        )
        return cls(
            sides,
            sizes,
            union,
            np.frombuffer(encoded["members"].as_buffer(), np.uint8).reshape(
                len(union), -1
            ),
        )

    def holders(self, token_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of the token-by-member indicator matrix for the given indices into ``union``."""
        for start in range(0, len(token_indices), _TOKENS_PER_BATCH):
            yield np.unpackbits(
                self.bits[token_indices[start : start + _TOKENS_PER_BATCH]],
                axis=1,
                count=len(self.sides),
            )


def _encode(groups: pa.Array) -> pa.Array:
    unions, bitmaps = [], []
    for group in groups:
        sets = group.values
        union, token_idx = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        member_idx = sets.value_parent_indices().to_numpy()
        bits = np.zeros((len(union), -(-len(sets) // 8)), np.uint8)
        np.add.at(
            bits.ravel(),
            token_idx * bits.shape[1] + member_idx // 8,
            (128 >> member_idx % 8).astype(np.uint8),
        )
        unions.append(union)
        bitmaps.append(bits.tobytes())
    offsets = lengths_to_offsets(np.array([len(union) for union in unions]))
    return to_structs(
        union=to_lists(np.concatenate(unions), offsets),
        members=pa.array(bitmaps, pa.binary()),
    )


def _find_links(query: _Group, candidate: _Group, percent: int) -> np.ndarray:
    _, query_token_idx, candidate_token_idx = np.intersect1d(
        query.union, candidate.union, assume_unique=True, return_indices=True
    )
    max_overlap = sum(
        matrix.sum(axis=0, dtype=np.int64) for matrix in query.holders(query_token_idx)
    )
    # Prune by an upper bound on similarity: assume maximum overlap with the smallest feasible candidate set.
    eligible = np.flatnonzero(
        are_similar(
            max_overlap,
            query.sizes,
            np.maximum(max_overlap, candidate.sizes.min()),
            percent,
        )
    )
    if not len(eligible):
        return np.empty((2, 0), np.int64)
    overlap = sum(
        (
            query_bits[:, eligible].T.astype(np.float32)
            @ candidate_bits.astype(np.float32)
        ).astype(np.int64)
        for query_bits, candidate_bits in zip(
            query.holders(query_token_idx), candidate.holders(candidate_token_idx)
        )
    )
    query_idx, candidate_idx = np.nonzero(
        are_similar(overlap, query.sizes[eligible, None], candidate.sizes, percent)
    )
    sides, node_idx = np.unique(
        np.concatenate([query.sides[eligible], candidate.sides]), return_inverse=True
    )
    roots = sides[
        label_components(
            len(sides), node_idx[query_idx], node_idx[len(eligible) + candidate_idx]
        )
    ]
    return np.stack([sides, roots])[:, sides != roots]
