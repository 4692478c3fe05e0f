"""Exact Jaccard self-join on word shingles, using a token-group matrix.

1. Count shingles across the corpus. Only shared shingles can appear in an intersection, so each set keeps
   only those, and a set with too few of them cannot match. Identical sets are deduplicated.
2. Bucket similar sets by MinHash (the ``family`` column) and split each bucket into *groups* of bounded size.
   Each group stores the union of its members' tokens; these unions form the token-group matrix.
3. Apply prefix filtering. A match must contain most of a set's tokens, and so at least one of its few rarest
   tokens, the *probes*. Looking up the probes in the matrix yields the candidate groups.
4. Verify the candidates. A set's overlap with a group's union is an upper bound on its overlap with any
   member, so members are compared exactly only against sets whose bound is high enough.

Only connected components are needed, so sets known to be connected are never compared. Sets that match their
bucket's leader, its most typical set, join its cluster (the ``side`` column). The first group of each bucket
is joined first, which merges the clusters of a large component before its other groups are processed. This
keeps the cost of a near-duplicate component linear in its size.

See Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021), for the matrix.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.support.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_lists,
)
from farelake.llm.support.counting import Occurrences, Repeats, find_repeats
from farelake.llm.support.hashing import RabinKarp
from farelake.llm.support.keys import KeyedTable
from farelake.llm.support.tasks import materialize_to_scratch, text_or_empty
from farelake.llm.support.texts import Texts
from farelake.llm.token_groups import are_similar, open_groups, encode_groups
from farelake.operators.components import connected_components
from farelake.operators.joins import join_lookup, join_skewed
from farelake.operators.skew import sample_rows
from farelake.runtime.scratch import release

# Target number of sets per group. Groups hold fewer sets if their total token count would exceed GROUP_TOKENS.
GROUP_SETS = 256
GROUP_TOKENS = 1 << 18

# Tokens over this many times as frequent as a set's typical ones are boilerplate and excluded from its MinHash.
_BOILERPLATE_FACTOR = 4
# Sets are wide rows, so even a small bucket is worth treating as a hot key.
_HOT_FAMILY_SETS = 100
_SIEVE_MASK = (1 << 20) - 1

_SETS_SCHEMA = "key long, size long, family long, oddness double, tokens array<long>, probes array<long>"
_HASH_COLUMNS = ["high", "low"]


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's set holds the 64-bit hashes
    of its distinct ``shingle_words``-word shingles; a shorter document has a single shingle of all its words.

    Returns the input rows with ``n_shingles``, ``component_id`` (the lowest id in the row's connected component)
    and ``kept``, which is true for exactly one row with that id. Duplicate rows are linked like any other
    identical documents. Null or blank texts have an empty set and are never linked, even to each other.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "a shingle needs at least one word, and the similarity must be from 1 to 100 percent"
        )
    keyed = KeyedTable.of(docs)
    token_sets = find_repeats(
        keyed.select(text=text_or_empty()),
        partial(_extract_shingles, shingle_words),
        partial(_build_shared_token_sets, min_percent),
        _SETS_SCHEMA,
    )
    # Sets can only be identical if all their tokens are shared. Salt the others with their key to keep them distinct.
    salt = F.when(F.isnull("family") | (F.size("tokens") < F.col("size")), F.col("key"))
    sets = materialize_to_scratch(
        token_sets.withColumns(
            {name: F.xxhash64(F.lit(name), "tokens", salt) for name in _HASH_COLUMNS}
        )
    )
    distinct = materialize_to_scratch(
        sets.filter(F.isnotnull("family"))
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.min("key").alias("key"),
            *[F.any_value(name).alias(name) for name in token_sets.drop("key").columns]
        )
    )
    clustered = materialize_to_scratch(_cluster_by_leader(distinct, min_percent))
    release(distinct)

    groups = materialize_to_scratch(_form_groups(clustered))
    labelled = clustered.select(*_HASH_COLUMNS, "key", "side")
    for merges in _merge_clusters(groups, min_percent):
        labelled = materialize_to_scratch(_relabel(labelled, merges))
    release(clustered, groups)

    min_keys = labelled.groupBy("side").agg(F.min("key").alias("component"))
    components = join_skewed(labelled, min_keys, ["side"]).select(
        *_HASH_COLUMNS, "component"
    )
    members = join_skewed(
        sets.select("key", "size", *_HASH_COLUMNS), components, _HASH_COLUMNS
    ).select(
        "key",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "key").alias("component"),
    )
    return keyed.attach(keyed.name_components(members))


def _extract_shingles(width: int, texts: pa.Array) -> Occurrences:
    """Return the distinct shingle hashes of each text."""
    words = Texts.of(pc.ascii_lower(texts)).words()
    widths = np.clip(words.counts, 1, width)
    shingle_counts = words.counts - widths + 1
    offsets = lengths_to_offsets(shingle_counts)
    text_index = parent_indices(offsets)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    hashes = RabinKarp(words.hashes()).stretches(starts, starts + widths[text_index])
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    distinct = run_offsets(text_index, hashes)[:-1]
    return Occurrences(hashes[distinct], hashes[distinct], text_index[distinct])


def _build_shared_token_sets(percent: int, repeats: Repeats) -> pa.RecordBatch:
    """Build one row per document. Only those with enough shared tokens to match get tokens, probes and a bucket."""
    sizes, n_docs = repeats.sizes, len(repeats.sizes)
    doc_index = np.searchsorted(repeats.documents, repeats.key)
    n_shared = np.bincount(doc_index, minlength=n_docs)
    # A match contains at least `min_overlap` shared tokens, so any `n_shared - min_overlap + 1` must include one.
    min_overlap = -(-sizes * percent // 100)
    can_match = n_shared >= np.maximum(min_overlap, 1)
    probe_counts = np.where(can_match, n_shared - min_overlap + 1, 0)
    offsets = lengths_to_offsets(np.where(can_match, n_shared, 0))

    eligible = np.flatnonzero(can_match[doc_index])
    rarest_first = eligible[
        np.lexsort(
            (
                ~repeats.fingerprint[eligible],
                repeats.count[eligible],
                doc_index[eligible],
            )
        )
    ]
    tokens = repeats.fingerprint[rarest_first]
    frequency = repeats.count[rarest_first]
    doc_index = doc_index[rarest_first]
    starts = offsets[:-1][can_match]

    # A near-duplicate's own edits end up in its probes, so compute the MinHash from the last probe onwards.
    last_probe = (offsets[:-1] + probe_counts - 1)[doc_index]
    is_typical = (np.arange(len(tokens)) >= last_probe) & (
        frequency <= _BOILERPLATE_FACTOR * frequency[last_probe]
    )
    min_hash = np.zeros(n_docs, np.uint64)
    min_hash[can_match] = np.minimum.reduceat(
        np.where(is_typical, tokens, np.iinfo(np.uint64).max), starts
    )
    tokens = tokens.view(np.int64)
    return pa.record_batch(
        {
            "key": repeats.documents,
            "size": sizes,
            "family": pa.array(min_hash.view(np.int64), mask=~can_match),
            "oddness": (
                sizes - n_shared + np.bincount(doc_index, 1 / frequency, n_docs)
            )
            / np.maximum(sizes, 1),
            "tokens": to_lists(tokens, offsets),
            "probes": to_lists(
                tokens[concat_ranges(offsets[:-1], probe_counts)],
                lengths_to_offsets(probe_counts),
            ),
        }
    )


def _cluster_by_leader(sets: DataFrame, percent: int) -> DataFrame:
    """Assign initial clusters by comparing each set with its bucket's leader (the most typical set).

    Adds ``led``, true for sets that match the leader, and ``side``: the leader's key if so, else the set's own.
    """
    most_typical = F.min_by(
        F.struct("key", "size", "tokens"), F.struct("oddness", "key")
    )
    leaders = sets.groupBy("family").agg(most_typical.alias("leader"))
    overlap = F.size(F.array_intersect("tokens", "leader.tokens")).cast("long")
    is_leader = F.col("key") == F.col("leader.key")
    return (
        join_skewed(sets, leaders, ["family"], min_hot_rows=_HOT_FAMILY_SETS)
        .withColumn(
            "led",
            is_leader
            | are_similar(overlap, F.col("size"), F.col("leader.size"), percent),
        )
        .withColumn(
            "side", F.when(F.col("led"), F.col("leader.key")).otherwise(F.col("key"))
        )
        .drop("leader", "oddness")
    )


def _form_groups(sets: DataFrame) -> DataFrame:
    """Split each bucket by ``led``, then into groups of bounded size with a zero-based ``share`` index."""
    group_keys = ["family", "led"]
    weight = F.greatest(F.lit(1 / GROUP_SETS), F.size("tokens") / GROUP_TOKENS)
    oversized = (
        sets.groupBy(*group_keys)
        .agg(F.ceil(F.sum(weight)).alias("shares"))
        .filter(F.col("shares") > 1)
    )
    groups = (
        join_lookup(sets, materialize_to_scratch(oversized), group_keys)
        .groupBy(
            *group_keys,
            F.pmod(F.xxhash64("key"), F.coalesce("shares", F.lit(1))).alias("share")
        )
        .agg(
            F.min("key").alias("id"),
            F.min("side").alias("side"),
            (F.min("side") != F.max("side")).alias("mixed"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.collect_list(F.struct("side", "size", "tokens", "probes")).alias("sets"),
        )
    )
    return encode_groups(groups.drop(*group_keys))


def _merge_clusters(groups: DataFrame, percent: int) -> Iterator[DataFrame]:
    """Yield mappings from old cluster id (``side``) to new cluster id (``merged``), to be applied in order."""
    is_first = F.col("share") == 0
    self_pairs = groups.filter("mixed").select(
        F.col("id").alias("asker"), F.col("id").alias("holder")
    )
    first_group_pairs = _find_candidate_pairs(groups.filter(is_first), percent)
    merges = _find_cluster_merges(groups, first_group_pairs.union(self_pairs), percent)
    yield merges
    if not groups.filter(~is_first).isEmpty():
        pairs = _find_candidate_pairs(
            _relabel(groups, merges), percent, askers=~is_first
        )
        yield _find_cluster_merges(groups, pairs, percent, merges)


def _find_candidate_pairs(
    groups: DataFrame, percent: int, askers: Column | None = None
) -> DataFrame:
    """Return id pairs of a query group (``asker``) and a group containing one of its probes (``holder``).

    Pairs entirely within one cluster are skipped. ``askers`` selects the query groups and defaults to all.
    """
    cluster_key = F.struct(
        "mixed",
        F.when(F.col("mixed"), F.col("id")).otherwise(F.col("side")).alias("name"),
    )
    groups = groups.withColumns(
        {"camp": cluster_key, "asks": F.lit(True) if askers is None else askers}
    )
    probes = groups.filter("asks").select(
        F.explode("probes").alias("token"),
        F.col("id").alias("asker"),
        "camp",
        "smallest",
        "largest",
    )
    matrix = groups.select(
        F.explode("union").alias("token"),
        F.struct("id", "camp", "asks", "smallest", "largest").alias("holder"),
    )
    sample = sample_rows(groups).select(F.explode("union").alias("token"))
    if askers is not None:
        # With few query groups, most of the matrix can be pruned before the shuffle. The mask caps the broadcast size.
        low_bits = F.col("token").bitwiseAND(_SIEVE_MASK)
        probe_filter = F.broadcast(probes.select(low_bits.alias("asked")).distinct())
        matrix = matrix.join(probe_filter, low_bits == F.col("asked"), "semi")
    # Deduplicate probes per cluster key so that the join never pairs up groups of the same cluster.
    queries = probes.groupBy("token", "camp").agg(
        F.min("smallest").alias("low"), F.max("largest").alias("high")
    )
    # Matching is symmetric, so one direction is enough when both groups are query groups.
    is_ordered = F.when(F.col("holder.asks"), F.col("camp") < F.col("holder.camp"))
    return (
        join_skewed(matrix, queries, ["token"], "inner", sample=sample)
        .filter(is_ordered.otherwise(F.col("camp") != F.col("holder.camp")))
        .filter(
            100 * F.least("high", "holder.largest")
            >= percent * F.greatest("low", "holder.smallest")
        )
        .join(probes, ["token", "camp"])
        .select("asker", F.col("holder.id").alias("holder"))
        .distinct()
    )


def _find_cluster_merges(
    groups: DataFrame,
    pairs: DataFrame,
    percent: int,
    prior_merges: DataFrame | None = None,
) -> DataFrame:
    edges = materialize_to_scratch(open_groups(groups, pairs, percent))
    if prior_merges is not None:
        edges = _relabel(_relabel(edges, prior_merges, "src"), prior_merges, "dst")
    return connected_components(edges).toDF("side", "merged")


def _relabel(rows: DataFrame, merges: DataFrame, column: str = "side") -> DataFrame:
    joined = join_lookup(rows, merges.withColumnRenamed("side", column), [column])
    return joined.withColumn(column, F.coalesce("merged", column)).drop("merged")
