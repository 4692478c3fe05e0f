"""Compute content-defined hash keys for every window of a byte string, so identical windows can be grouped.

A window's *anchor* is its minimizer: the minimum hash among its k-grams. Its *core* is the leftmost k-gram with
that hash, extended by half of the window's remaining bytes towards the side that has more of them. Adjacent
windows usually share both, so a few keys cover hundreds of windows.
"""

import numpy as np
import pyarrow as pa

from farelake.llm.support.arrays import (
    from_binary,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_lists,
    to_structs,
)
from farelake.llm.support.hashing import RabinKarp


def find_anchored_runs(window_size: int, num_kgrams: int, pieces: pa.Array) -> pa.Array:
    """Return a list for each piece with one entry per (segment, core) pair.

    Pieces must be at least ``window_size`` bytes long. Each window's anchor is chosen from ``num_kgrams`` k-grams.
    A ``segment``, identified by its start offset in the piece, is a run of at most ``window_size`` consecutive
    windows with the same ``anchor``. Its windows with the given ``core`` lie in the byte range ``start`` to
    ``stop``. ``echoes`` is true if the core occurs at multiple positions in the segment.
    """
    data, offsets = from_binary(pieces)
    hasher = RabinKarp(data)
    kgram_len = window_size - num_kgrams + 1
    extension_len = num_kgrams // 2
    hashes = hasher.windows(kgram_len)
    anchors = _sliding_minimum(hashes, num_kgrams)
    seg_starts, seg_ends = _segment_bounds(anchors, offsets, window_size)

    # The core only changes when a minimizer leaves the window or crosses its midpoint.
    anchor_pos = np.flatnonzero(hashes <= anchors[seg_starts].max())
    anchor_pos = anchor_pos[np.isin(hashes[anchor_pos], anchors[seg_starts])]
    boundaries = np.unique(
        np.concatenate(
            [
                seg_starts,
                seg_ends,
                anchor_pos + 1,
                np.maximum(anchor_pos - extension_len + 1, 0),
            ]
        )
    )
    seg_idx = np.searchsorted(seg_starts, boundaries[:-1], side="right") - 1
    in_segment = boundaries[:-1] < seg_ends[seg_idx]
    seg_idx = seg_idx[in_segment]
    starts = boundaries[:-1][in_segment]
    stops = boundaries[1:][in_segment] + window_size - 1
    core_pos = _next_occurrence(hashes, anchor_pos, anchors[starts], starts)
    core_pos -= extension_len * (core_pos - starts >= extension_len)
    core_hashes = hasher.stretches(core_pos, core_pos + kgram_len + extension_len)

    order = np.lexsort((core_hashes, seg_idx))
    runs = run_offsets(seg_idx[order], core_hashes[order])
    first_idx = order[runs[:-1]]
    last_idx = order[runs[1:] - 1]
    piece_idx = np.searchsorted(offsets, starts[first_idx], side="right") - 1
    bounds = {
        "segment": seg_starts[seg_idx[first_idx]],
        "start": starts[first_idx],
        "stop": stops[last_idx],
    }
    entries = to_structs(
        **{
            name: (bound - offsets[piece_idx]).astype(np.int32)
            for name, bound in bounds.items()
        },
        anchor=anchors[starts[first_idx]].view(np.int64),
        core=core_hashes[first_idx].view(np.int64),
        echoes=np.minimum.reduceat(core_pos[order], runs[:-1])
        < np.maximum.reduceat(core_pos[order], runs[:-1]),
    )
    return to_lists(entries, np.searchsorted(piece_idx, np.arange(len(offsets))))


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the minimum of every ``window_size`` consecutive values by doubling the span on each pass."""
    out_buffer, spare_buffer = np.empty((2, len(values)), values.dtype)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(
            values[:-step], values[step:], out=out_buffer[: len(values) - step]
        )
        out_buffer, spare_buffer, span = spare_buffer, out_buffer, span + step
    return values


def _segment_bounds(
    anchors: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) window index of each segment."""
    piece_ends = offsets[1:] - window_size + 1
    boundaries = np.union1d(
        run_offsets(anchors), np.concatenate([offsets[:-1], piece_ends])
    )
    piece_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    # Drop runs that cross a piece boundary. Periodic text can produce arbitrarily long runs, so split long ones.
    segment_counts = np.where(
        boundaries[:-1] < piece_ends[piece_idx],
        -(-np.diff(boundaries) // window_size),
        0,
    )
    run_idx = parent_indices(lengths_to_offsets(segment_counts))
    seg_starts = boundaries[run_idx] + window_size * concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    return seg_starts, np.minimum(boundaries[run_idx + 1], seg_starts + window_size)


def _next_occurrence(
    hashes: np.ndarray, positions: np.ndarray, targets: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """For each target hash, return its first occurrence in ``positions`` at or after the corresponding start."""
    unique_hashes, hash_ids = np.unique(hashes[positions], return_inverse=True)
    keys = np.sort(hash_ids * len(hashes) + positions)
    return keys[
        np.searchsorted(
            keys, np.searchsorted(unique_hashes, targets) * len(hashes) + starts
        )
    ] % len(hashes)
