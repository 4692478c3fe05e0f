"""Helpers for span columns: arrays of half-open ``[start, stop)`` intervals within a document."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.llm.support.arrays import (
    lengths_to_offsets,
    parent_indices,
    to_lists,
    to_structs,
)

SPANS_SCHEMA = "array<struct<start: long, stop: long>>"


def spans_or_empty(column: str) -> Column:
    """Replace nulls in a span column with empty arrays."""
    return F.coalesce(column, F.array().cast(SPANS_SCHEMA))


def to_spans(starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a span column in which row ``i`` holds the intervals from ``offsets[i]`` to ``offsets[i + 1]``."""
    return to_lists(
        to_structs(start=starts.astype(np.int64), stop=stops.astype(np.int64)), offsets
    )


def from_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a span column into the row index, start and stop of each interval."""
    starts, stops = spans.flatten().flatten()
    return (
        parent_indices(lengths_to_offsets(pc.list_value_length(spans).to_numpy())),
        starts.to_numpy(),
        stops.to_numpy(),
    )
