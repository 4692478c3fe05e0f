"""Vectorized text and word operations on batches of texts stored in a contiguous UTF-8 buffer."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from farelake.llm.support.arrays import (
    interval_mask,
    from_binary,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_binary,
)

# Word delimiters: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Bytes of text a Python task processes at a time. Working memory is roughly a dozen times this size.
BLOCK_BYTES = 2 << 20


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices of about ``block_bytes``. Individual texts are never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(start, stop)
        for start, stop in pairwise(run_offsets(starts // block_bytes).tolist())
    )


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are :data:`WHITE_SPACE`."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in a batch of texts, with per-text offsets into those ranges."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        words = to_binary(
            self.data[~is_white_space(self.data)],
            lengths_to_offsets(self.stops - self.starts),
        ).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
            words.indices.to_numpy()
        ]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``width`` words within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return parent_indices(lengths_to_offsets(window_counts)), concat_ranges(
            self.offsets[:-1], window_counts
        )


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as a contiguous byte buffer with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build a batch from an Arrow string or binary column, treating nulls as empty."""
        return cls(*from_binary(column))

    def words(self) -> Words:
        """Split each text into words: maximal runs of bytes other than :data:`WHITE_SPACE`."""
        in_word = ~is_white_space(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(self.data, starts, stops, np.searchsorted(starts, self.offsets))

    def without(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return each text's bytes with the given ranges of ``data`` removed. Ranges must be sorted and non-empty."""
        removed_before = lengths_to_offsets(stops - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return to_binary(
            self.data[~interval_mask(len(self.data), starts, stops)],
            self.offsets - removed_before,
        )
