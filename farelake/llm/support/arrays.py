"""Ragged data as flat numpy arrays. Item ``i`` of a ragged array is ``values[offsets[i]:offsets[i + 1]]``."""

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous items to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each item's integers or booleans. Empty items sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def interval_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of the positions inside the intervals, which must be sorted and non-overlapping."""
    boundaries = np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def merge_intervals(
    keys: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent intervals per key and return their keys, starts and stops in sorted order."""
    if not len(keys):
        return keys, starts, stops
    unique_keys, key_idx = np.unique(keys, return_inverse=True)
    # Shift each key into its own range on a shared axis, so intervals with different keys never merge.
    stride = int(stops.max()) + 1
    global_starts = np.sort(key_idx * stride + starts)
    global_stops = np.sort(key_idx * stride + stops)
    gaps = global_starts[1:] > global_stops[:-1]
    global_starts = global_starts[np.r_[True, gaps]]
    global_stops = global_stops[np.r_[gaps, True]]
    return (
        unique_keys[global_starts // stride],
        global_starts % stride,
        global_stops % stride,
    )


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given edges ``left[i]``-``right[i]``."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return root


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one byte string per item."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array with one list per item."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_structs(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine columns of equal length into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
