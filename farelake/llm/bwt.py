"""Multi-string Burrows-Wheeler transforms (BWTs): construction, and merging by interleave refinement.

A BWT has one *row* per suffix of every string, in sorted order, and stores the symbol preceding that suffix.
Symbols are byte values plus one. Each string ends in the terminator 0, which never matches another symbol.

See Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), and Egidi and Manzini,
"Lightweight BWT and LCP merging via the Gap algorithm" (2017).
"""

from collections.abc import Sequence

import numpy as np

from farelake.llm.support.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

SYMBOL_DTYPE = np.dtype("<u2")

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 63 // _SYMBOL_BITS


def transform(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the BWT of one shard's strings, sorting the suffixes by prefix doubling."""
    text = np.insert(data.astype(SYMBOL_DTYPE) + 1, offsets[1:], 0)
    string_ids = parent_indices(offsets + np.arange(len(offsets)))
    suffix_lengths = offsets[1:][string_ids] + string_ids - np.arange(len(text))
    padded = np.pad(text, (0, _SYMBOLS_PER_KEY))
    keys = np.zeros(len(text), np.int64)
    for step in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys |= padded[step : step + len(text)]
    keys &= -1 << _SYMBOL_BITS * np.maximum(_SYMBOLS_PER_KEY - suffix_lengths, 0)

    suffixes = np.arange(len(text))
    rank = np.empty(len(text), np.int64)
    tied_rows = suffixes.copy()
    depth = _SYMBOLS_PER_KEY
    while len(tied_rows):
        order = np.argsort(keys)
        tied = suffixes[tied_rows] = suffixes[tied_rows][order]
        runs = run_offsets(keys[order])
        sizes = np.diff(runs)
        rank[tied] = np.repeat(tied_rows[runs[:-1]], sizes)
        still_tied = np.repeat(sizes > 1, sizes)
        tied_rows = tied_rows[still_tied]
        tied = tied[still_tied]
        next_rank = np.where(
            suffix_lengths[tied] < depth,
            string_ids[tied],
            rank.take(tied + depth, mode="clip"),
        )
        keys = rank[tied] * len(text) + next_rank
        depth = 2 * depth
    return text[suffixes - 1]


class BwtMerge:
    """Merge several BWTs, ordering their concatenated rows by the first ``depth`` bytes of each suffix.

    The merge reads only the BWTs and never compares suffixes. After pass ``h``, the interleave consists of
    *blocks* of rows with the same ``h``-byte prefix. The next pass scans the rows in that order and buckets them
    by symbol, extending the sorted prefix by one byte. A boundary created in pass ``h + 1`` separates suffixes
    whose longest common prefix (LCP) is exactly ``h``.

    Each pass scans only the blocks split by the previous pass, skipping the largest child of each. A row is
    therefore scanned a logarithmic number of times, regardless of repeat length.

    ``interleave`` lists the rows in merged order. ``common_prefix[i]`` is the LCP length of the suffixes at
    positions ``i - 1`` and ``i``, capped at ``depth``.
    """

    def __init__(self, transforms: Sequence[np.ndarray], depth: int) -> None:
        self.depth = depth
        self._symbols = np.concatenate(transforms)
        size = len(self._symbols)
        bases = lengths_to_offsets(np.array([len(shard) for shard in transforms]))
        order = np.concatenate(
            [
                base + np.argsort(shard, kind="stable")
                for base, shard in zip(bases, transforms)
            ]
        )
        self._longer = _invert_permutation(order)
        first_symbols = self._symbols[order]
        self._terminators = np.flatnonzero(first_symbols == 0)

        self.interleave = np.argsort(first_symbols, kind="stable").astype(np.int32)
        self._place = _invert_permutation(self.interleave)
        blocks = run_offsets(
            first_symbols[self.interleave],
            np.minimum(np.arange(size), len(self._terminators)),
        )
        self._block = parent_indices(blocks).astype(np.int32)[self._place]
        self._starts, self._sizes = np.empty((2, 2 * size), np.int32)
        self._block_count = 0
        self.common_prefix = np.full(size + 1, depth, np.int32)
        self.common_prefix[blocks] = 0

        starts, sizes = blocks[:-1], np.diff(blocks)
        self._add_blocks(starts, sizes)
        is_trailing = np.zeros(len(starts), bool)
        for lcp in range(1, depth):
            if not len(starts):
                break
            starts, sizes, is_trailing = self._refine(starts, sizes, is_trailing, lcp)

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the string index and length of each suffix that shares its first ``depth`` bytes with another."""
        matches_previous = self.common_prefix >= self.depth
        is_repeated = (matches_previous[:-1] | matches_previous[1:])[self._place]
        rows = self._terminators
        string_ids = np.arange(len(self._terminators))
        matches = []
        while len(rows):
            matches.append(string_ids[is_repeated[rows]])
            has_preceding = self._symbols[rows] != 0
            rows = self._longer[rows[has_preceding]]
            string_ids = string_ids[has_preceding]
        return np.concatenate(matches), parent_indices(
            lengths_to_offsets(np.array([len(ids) for ids in matches]))
        )

    def _refine(
        self, starts: np.ndarray, sizes: np.ndarray, is_trailing: np.ndarray, lcp: int
    ) -> tuple[np.ndarray, ...]:
        """Run one pass and return the blocks to scan next. ``is_trailing`` marks blocks after their skipped sibling."""
        rows = self.interleave.take(concat_ranges(starts, sizes))
        symbols = self._symbols.take(rows)
        order = np.argsort(symbols, kind="stable")[np.count_nonzero(symbols == 0) :]
        rows = self._longer.take(rows.take(order)).astype(np.intp)
        source = np.repeat(np.arange(len(sizes)), sizes).take(order)
        block = self._block.take(rows)

        # Rows from the same source block form one part of their block. Skip parts that span the whole block.
        part_offsets = run_offsets(block, source)
        split_parts = np.flatnonzero(
            np.diff(part_offsets) < self._sizes.take(block.take(part_offsets[:-1]))
        )
        part_starts = part_offsets.take(split_parts)
        part_sizes = part_offsets.take(split_parts + 1) - part_starts
        rows = rows.take(concat_ranges(part_starts, part_sizes))
        return self._split(
            rows,
            part_sizes,
            block.take(part_starts),
            is_trailing.take(source.take(part_starts)),
            lcp,
        )

    def _split(
        self,
        rows: np.ndarray,
        part_sizes: np.ndarray,
        part_block: np.ndarray,
        is_trailing: np.ndarray,
        lcp: int,
    ) -> tuple[np.ndarray, ...]:
        """Split each part into its own block. Unscanned rows stay together between the leading and trailing parts."""
        part_offsets = lengths_to_offsets(part_sizes)
        parent_offsets = run_offsets(part_block)
        first_parts = parent_offsets[:-1]
        parts_per_block = np.diff(parent_offsets)
        parents = part_block.take(first_parts)
        scanned_sizes = np.diff(part_offsets.take(parent_offsets))
        block_starts = self._starts.take(parents)
        rest_sizes = self._sizes.take(parents) - scanned_sizes
        rest_slots = first_parts + np.add.reduceat(
            ~is_trailing, first_parts, dtype=np.intp
        )
        shift = block_starts - part_offsets.take(first_parts)
        rest_starts = shift + part_offsets.take(rest_slots)
        part_starts = (
            np.repeat(shift, parts_per_block)
            + part_offsets[:-1]
            + is_trailing * np.repeat(rest_sizes, parts_per_block)
        )

        has_rest = rest_sizes > 0
        self._starts[parents[has_rest]], self._sizes[parents[has_rest]] = (
            rest_starts[has_rest],
            rest_sizes[has_rest],
        )
        self._block[rows] = np.repeat(
            self._add_blocks(part_starts, part_sizes), part_sizes
        )
        self._move(rows, concat_ranges(part_starts, part_sizes))

        starts = np.insert(part_starts, rest_slots[has_rest], rest_starts[has_rest])
        sizes = np.insert(part_sizes, rest_slots[has_rest], rest_sizes[has_rest])
        child_counts = parts_per_block + has_rest
        self.common_prefix[starts[starts != np.repeat(block_starts, child_counts)]] = (
            lcp
        )
        indices = np.arange(len(sizes))
        largest = np.repeat(
            np.maximum.reduceat(
                sizes << 32 | indices, lengths_to_offsets(child_counts)[:-1]
            )
            & 0xFFFFFFFF,
            child_counts,
        )
        to_scan = np.flatnonzero(indices != largest)
        return (
            starts.take(to_scan),
            sizes.take(to_scan),
            to_scan > largest.take(to_scan),
        )

    def _move(self, rows: np.ndarray, positions: np.ndarray) -> None:
        """Move rows, grouped by block, to new positions in their blocks. Displaced rows fill the vacated positions."""
        old_positions = self._place.take(rows)
        self.interleave[old_positions] = -1
        displaced = self.interleave.take(positions)
        displaced = displaced[displaced >= 0]
        self.interleave[positions], self._place[rows] = rows, positions
        vacated = old_positions[self.interleave.take(old_positions) < 0]
        self.interleave[vacated], self._place[displaced] = displaced, vacated

    def _add_blocks(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        new_ids = slice(self._block_count, self._block_count + len(starts))
        self._starts[new_ids], self._sizes[new_ids], self._block_count = (
            starts,
            sizes,
            new_ids.stop,
        )
        return np.arange(new_ids.start, new_ids.stop)


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.int32)
    inverse[permutation] = np.arange(len(permutation))
    return inverse
