"""Remove byte strings that occur more than once, found by merging Burrows-Wheeler transforms (BWTs).

The BWT of a whole corpus is too large for one task, so the corpus is first partitioned to co-locate equal windows.
A window's *anchor* is the minimum hash of its shorter substrings (a minimizer), and adjacent windows with the same
anchor form a *segment*. A window's *core* is the anchor substring extended to over half the window, towards the
side with more room. Equal windows have equal anchors and equal cores, so:

- a window with a unique core cannot be a duplicate and is filtered out;
- identical segments are duplicates in full, so only one copy is processed further;
- the remaining segments are bucketed by anchor. Each shard of a bucket is transformed independently, and the
  transforms are merged. The common prefixes found during the merge give the repeated intervals.

Segments of a hot anchor (one with too many distinct segments, as at the edge of a very common passage) are split
again using longer substrings. At the last level the substring is the whole window, so every bucket stays small.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm import bwt
from farelake.llm.anchors import find_anchored_runs
from farelake.llm.support.arrays import (
    from_binary,
    merge_intervals,
    run_offsets,
    run_sums,
    to_lists,
    to_structs,
)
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
from farelake.llm.support.texts import Texts, block_slices
from farelake.operators.joins import join_lookup, join_skewed
from farelake.runtime.scratch import release

BUCKET_BYTES = 1 << 19
SHARDS_PER_BUCKET = 8
SEGMENTS_PER_ANCHOR = 1024

_SLICE_BYTES = 1 << 17
_NARROWING_FACTOR = 8
_RUNS_SCHEMA = "key long, base int, segment int, start int, stop int, anchor long, core long, echoes boolean"
_SHARDS_SCHEMA = (
    "bucket long, digests array<binary>, lengths array<long>, transform binary"
)


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first and those that overlap within a document. Matches never
    cross document boundaries and are detected on the original input.

    Returns the rows with ``kept_bytes``, ``n_bytes`` (before removal), ``n_removed``, ``removed`` (the maximal byte
    intervals) and ``n_spans``. ``text`` becomes the kept bytes, with U+FFFD replacing partially removed characters.
    Null text becomes empty, and text shorter than ``min_bytes`` is unchanged. Duplicate rows of at least that
    length have all their text removed.
    """
    if min_bytes < 1:
        raise ValueError("a repeat needs at least one byte")
    keyed = KeyedTable.of(docs)
    levels = list(
        _build_segments(keyed.select(data=text_or_empty().cast("binary")), min_bytes)
    )
    segments = reduce(DataFrame.unionByName, levels)
    intervals = materialize_to_scratch(
        join_skewed(
            segments.select("key", "offset", "digest"),
            _find_repeated_spans(segments, min_bytes),
            ["digest"],
            "inner",
        )
        .select("key", "offset", F.inline("spans"))
        .withColumns(
            {bound: F.col("offset") + F.col(bound) for bound in ("start", "stop")}
        )
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", "stop")).alias("removed"))
    )
    release(*levels)
    remove_spans_udf = block_udf(
        _remove_byte_spans,
        f"kept_bytes binary, n_bytes long, n_removed long, n_spans long, removed {SPANS_SCHEMA}",
    )
    result = with_struct_fields(
        keyed.attach(intervals),
        remove_spans_udf(text_or_empty(), spans_or_empty("removed")),
    )
    return result.withColumn(
        "text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _build_segments(texts: DataFrame, width: int) -> Iterator[DataFrame]:
    """Yield segment DataFrames that together cover every candidate duplicate window, splitting hot anchors."""
    choices = max(1, width - width // _NARROWING_FACTOR)
    segments = _find_candidate_segments(_slice_texts(texts, width), width, choices)
    while choices > 1:
        variant_counts = segments.groupBy("anchor").agg(
            F.count_distinct("digest").alias("variants")
        )
        hot_anchors = materialize_to_scratch(
            variant_counts.filter(F.col("variants") > SEGMENTS_PER_ANCHOR).select(
                "anchor"
            )
        )
        if hot_anchors.isEmpty():
            break
        yield join_lookup(segments, hot_anchors, ["anchor"], "anti")
        choices = max(1, choices // _NARROWING_FACTOR)
        pieces = join_lookup(segments, hot_anchors, ["anchor"], "semi").select(
            "key", F.col("offset").alias("base"), "data"
        )
        segments = _find_candidate_segments(pieces, width, choices)
    yield segments


def _slice_texts(texts: DataFrame, width: int) -> DataFrame:
    """Split texts into pieces of bounded size that overlap so that each window falls in exactly one piece."""
    return (
        texts.filter(F.length("data") >= width)
        .withColumn(
            "base",
            F.explode(
                F.sequence(F.lit(0), F.length("data") - width, F.lit(_SLICE_BYTES))
            ),
        )
        .withColumn(
            "data", F.substring("data", F.col("base") + 1, _SLICE_BYTES + width - 1)
        )
    )


def _find_candidate_segments(pieces: DataFrame, width: int, choices: int) -> DataFrame:
    """Split pieces of ``data``, each at document offset ``base``, into segments of windows with a repeated core.

    Only hashes are shuffled to find the candidates. Each segment then gets its ``data``, ``digest`` and ``offset``.
    """
    # Avoid a column UDF: Spark would inline the slicing into its argument and hold the whole text once per slice.
    runs = materialize_to_scratch(
        pieces.select("key", "base", "data").mapInArrow(
            partial(_label_pieces, width, choices), _RUNS_SCHEMA
        )
    )
    cores = runs.groupBy("core").agg(
        ((F.count("*") > 1) | F.bool_or("echoes")).alias("recurs")
    )
    candidates = materialize_to_scratch(
        join_skewed(runs, cores.filter("recurs").select("core"), ["core"], "semi")
        .groupBy("key", "base", "segment", "anchor")
        .agg(
            F.min("start").alias("start"),
            (F.max("stop") - F.min("start")).alias("length"),
        )
        .groupBy("key", "base")
        .agg(F.collect_list(F.struct("anchor", "start", "length")).alias("segments"))
    )
    release(runs)
    segments = materialize_to_scratch(
        pieces.join(candidates.hint("shuffle_hash"), ["key", "base"])
        .select("key", "base", "data", F.inline("segments"))
        .withColumn("data", F.substring("data", F.col("start") + 1, F.col("length")))
        .withColumns(
            {
                "offset": F.col("base") + F.col("start"),
                "digest": F.unhex(F.sha2("data", 256)),
            }
        )
        .drop("base", "start")
    )
    release(candidates)
    return segments


def _find_repeated_spans(segments: DataFrame, width: int) -> DataFrame:
    """Return the ``digest`` and segment-relative repeated ``spans`` of each distinct segment that contains repeats."""
    distinct_segments = materialize_to_scratch(
        segments.groupBy("anchor", "digest", "length", "data").agg(
            (F.count("*") > 1).alias("copied")
        )
    )
    full_span = F.array(F.struct(F.lit(0), "length")).cast(SPANS_SCHEMA)
    exact_duplicates = distinct_segments.filter("copied").select(
        "digest", full_span.alias("spans")
    )

    unresolved_anchors = (
        distinct_segments.filter(~F.col("copied")).select("anchor").distinct()
    )
    segments_to_merge = distinct_segments.join(
        unresolved_anchors.hint("shuffle_hash"), "anchor", "semi"
    )
    total_bytes = segments_to_merge.agg(F.sum("length")).first()[0] or 0
    num_buckets = max(
        segments.sparkSession.sparkContext.defaultParallelism,
        total_bytes // BUCKET_BYTES,
    )
    merged = (
        segments_to_merge.select(
            F.pmod(F.xxhash64("anchor"), F.lit(num_buckets)).alias("bucket"),
            F.pmod(F.xxhash64("digest"), F.lit(SHARDS_PER_BUCKET)).alias("shard"),
            # Exact duplicates are already resolved, but may contain the match for a window in another segment.
            F.when(~F.col("copied"), F.col("digest")).alias("digest"),
            "data",
        )
        .groupBy("bucket", "shard")
        .applyInArrow(_transform_shard, _SHARDS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda shards: _merge_shards(shards, width),
            f"digest binary, spans {SPANS_SCHEMA}",
        )
    )
    repeats = materialize_to_scratch(
        merged.filter(F.isnotnull("digest")).union(exact_duplicates)
    )
    release(distinct_segments)
    return repeats


def _label_pieces(
    width: int, choices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run from :func:`find_anchored_runs`, with the ``key`` and ``base`` of its piece."""
    for batch in batches:
        for row_slice in block_slices(batch["data"], _SLICE_BYTES):
            runs = find_anchored_runs(width, choices, batch["data"][row_slice])
            piece_keys = (
                batch[row_slice]
                .select(["key", "base"])
                .take(runs.value_parent_indices())
            )
            labels = pa.RecordBatch.from_struct_array(runs.flatten())
            yield pa.record_batch(
                piece_keys.columns + labels.columns,
                piece_keys.column_names + labels.column_names,
            )


def _transform_shard(shard: pa.Table) -> pa.Table:
    data, offsets = from_binary(shard["data"])
    list_offsets = np.array([0, len(shard)])
    return pa.table(
        {
            "bucket": shard["bucket"][:1],
            "digests": to_lists(shard["digest"].combine_chunks(), list_offsets),
            "lengths": to_lists(np.diff(offsets), list_offsets),
            "transform": [bwt.transform(data, offsets).tobytes()],
        }
    )


def _merge_shards(shards: pa.Table, width: int) -> pa.Table:
    transforms = [
        np.frombuffer(shard.as_buffer(), bwt.SYMBOL_DTYPE)
        for shard in shards["transform"]
    ]
    digests, lengths = (
        shards[name].combine_chunks().flatten() for name in ("digests", "lengths")
    )
    segment_idx, suffix_length = bwt.BwtMerge(transforms, width).repeats()
    starts = lengths.to_numpy()[segment_idx] - suffix_length
    segment_idx, starts, stops = merge_intervals(segment_idx, starts, starts + width)
    offsets = run_offsets(segment_idx)
    return pa.table(
        {
            "digest": digests.take(segment_idx[offsets[:-1]]),
            "spans": to_spans(starts, stops, offsets),
        }
    )


def _remove_byte_spans(column: pa.Array, found: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    text_idx, starts, stops = merge_intervals(*from_spans(found))
    offsets = np.searchsorted(text_idx, np.arange(len(column) + 1))
    return to_structs(
        kept_bytes=texts.without(
            texts.offsets[text_idx] + starts, texts.offsets[text_idx] + stops
        ),
        n_bytes=np.diff(texts.offsets),
        n_removed=run_sums(stops - starts, offsets),
        n_spans=np.diff(offsets),
        removed=to_spans(starts, stops, offsets),
    )
