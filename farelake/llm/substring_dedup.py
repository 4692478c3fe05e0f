"""Remove passages that occur more than once, found by counting Rabin-Karp hashes of word windows."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.support.arrays import merge_intervals, run_offsets, to_structs
from farelake.llm.support.counting import Occurrences, Repeats, find_repeats
from farelake.llm.support.hashing import FIRST_BASE, SECOND_BASE, RabinKarp
from farelake.llm.support.keys import KeyedTable
from farelake.llm.support.spans import (
    SPANS_SCHEMA,
    from_spans,
    spans_or_empty,
    to_spans,
)
from farelake.llm.support.tasks import (
    block_udf,
    materialize_to_scratch,
    text_or_empty,
    with_struct_fields,
)
from farelake.llm.support.texts import Texts


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Words are delimited by ASCII whitespace and compared without normalization. All occurrences are removed,
    including the first and repeats within one document. Duplicates are detected on the original input, and
    whitespace around a removed span is preserved.

    Returns the rows with the deduplicated ``text``, ``n_words`` (before removal), ``n_removed`` and ``removed``
    (the maximal intervals of word positions). Null text becomes empty, and text with fewer than ``window`` words
    is unchanged. Duplicate rows of at least that length have all their words removed.

    A window is identified by a 64-bit hash within a bucket of about a million windows, selected by a second hash.
    The collision probability per window is about 2**-44, regardless of corpus size.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    keyed = KeyedTable.of(docs)
    intervals = find_repeats(
        keyed.select(text=text_or_empty()),
        partial(_hash_windows, window),
        partial(_maximal_intervals, window),
        f"key long, removed {SPANS_SCHEMA}",
    )
    docs_with_spans = keyed.attach(materialize_to_scratch(intervals)).withColumn(
        "removed", spans_or_empty("removed")
    )
    remove_spans_udf = block_udf(
        _remove_word_spans, "text string, n_words long, n_removed long"
    )
    return with_struct_fields(
        docs_with_spans, remove_spans_udf(text_or_empty(), F.col("removed"))
    )


def _hash_windows(window: int, texts: pa.Array) -> Occurrences:
    words = Texts.of(texts).words()
    text_idx, starts = words.windows(window)
    word_hashes = words.hashes()
    fingerprints, routing_hashes = (
        RabinKarp(word_hashes, base).windows(window)[starts]
        for base in (FIRST_BASE, SECOND_BASE)
    )
    return Occurrences(
        fingerprints, routing_hashes, text_idx, starts - words.offsets[text_idx]
    )


def _maximal_intervals(window: int, repeats: Repeats) -> pa.RecordBatch:
    keys, starts, stops = merge_intervals(
        repeats.key, repeats.place, repeats.place + window
    )
    offsets = run_offsets(keys)
    return pa.record_batch(
        {"key": keys[offsets[:-1]], "removed": to_spans(starts, stops, offsets)}
    )


def _remove_word_spans(column: pa.Array, removed: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    words = texts.words()
    text_idx, starts, stops = from_spans(removed)
    first_word = words.offsets[text_idx]
    deduped = texts.without(
        words.starts[first_word + starts], words.stops[first_word + stops - 1]
    )
    n_removed = np.bincount(text_idx, stops - starts, len(column)).astype(np.int64)
    return to_structs(
        text=deduped.view(pa.string()), n_words=words.counts, n_removed=n_removed
    )
