"""Tests that sequence packing preserves all tokens, respects capacity and leaves little unused space."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import queries
from farelake.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_bins,
)
from tests.helpers import collect_rows, make_df
from tests.llm import brute_force, corpora
from tests.llm.corpora import assert_rows, documents, numbered


def validate_and_count_tokens(packed_df, capacity):
    """Assert that each sequence's pieces are contiguous and within capacity, then return the token counts."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


def expected_pieces(rows, tokenizer_dir):
    encoded = brute_force.tokenize_texts(
        [text for _, text in rows], f"{tokenizer_dir}/word_bpe_49k.json", end_id=1
    )
    return [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(ids[start : start + 4096]),
        )
        for (doc_id, _), ids in zip(rows, encoded)
        for start in range(0, len(ids), 4096)
    ]


def test_plan_uses_fewer_bins_than_first_fit_decreasing():
    assert list(plan_bins(Counter([5, 4, 4, 3, 2, 2]), 10)) == [
        (Counter([5, 3, 2]), 1),
        (Counter([4, 4, 2]), 1),
    ]


def test_plan_size_is_independent_of_corpus_size():
    assert list(plan_bins({7: 10**12, 3: 10**12}, 10)) == [(Counter([7, 3]), 10**12)]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_each_bin_includes_longest_remaining_piece_and_maximizes_fill(lengths):
    remaining = Counter(lengths)
    for combination, n_bins in plan_bins(Counter(lengths), 30):
        for _ in range(n_bins):
            subset_sums = {max(remaining)}
            for length in (remaining - Counter([max(remaining)])).elements():
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 30
                }
            assert combination <= remaining and max(remaining) in combination
            assert sum(combination.elements()) == max(subset_sums)
            remaining -= combination
    assert not remaining


def test_splits_only_oversized_documents_and_preserves_token_ids(spark):
    rows = [(n, np.full(n, n, "<u4").tobytes()) for n in (0, 3, 4, 9)] + [(1, None)]
    pieces_df = split_into_pieces(make_df(spark, "doc_id long, ids binary", rows), 4)
    expected = [(3, 0, 0, 3), (4, 0, 0, 4), (9, 0, 0, 4), (9, 1, 4, 4), (9, 2, 8, 1)]
    assert_rows(pieces_df, ["doc_id", "piece", "start", "length"], expected)
    sequences = collect_rows(
        assemble_sequences(pack_pieces(pieces_df, 4)), "ids", "doc_ids", "offsets"
    )
    assert sorted(
        (np.frombuffer(ids, "<u4").tolist(), *rest) for ids, *rest in sequences
    ) == [
        ([3, 3, 3, 9], [3, 9], [0, 3]),
        ([4, 4, 4, 4], [4], [0]),
        ([9, 9, 9, 9], [9], [0]),
        ([9, 9, 9, 9], [9], [0]),
    ]


def test_handles_skewed_lengths_and_duplicate_rows(spark, at_any_size):
    rows = [(None, 0, 7)] * 600 + [(n, 0, 1 + n % 50) for n in range(600)]
    packed_df = pack_pieces(
        corpora.add_conflicting_columns(
            make_df(spark, "doc_id long, piece int, length long", rows)
        ),
        64,
    )
    token_counts = validate_and_count_tokens(packed_df, 64)
    assert sum(token_counts) == sum(length for _, _, length in rows)
    assert len(token_counts) <= 1.02 * sum(token_counts) / 64
    corpora.assert_columns_preserved(packed_df)


def test_raises_on_oversized_or_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_df(
                spark,
                "doc_id long, piece int, length long",
                [(1, 0, 5), (2, 0, None), (3, 0, 4)],
            ),
            4,
        )


def test_handles_edge_case_rows(spark, tokenizer_dir):
    packed_df = pack_pieces(
        queries.build_training_pieces(documents(spark, corpora.make_edge_case_rows()))
    )
    assert_rows(
        packed_df,
        queries.PACKING_COLUMNS[:5],
        expected_pieces(corpora.make_edge_case_rows(), tokenizer_dir),
    )
    validate_and_count_tokens(packed_df, 4096)


def test_empty_table(spark):
    assert (
        collect_rows(
            pack_pieces(queries.build_training_pieces(numbered(spark, []))),
            *queries.PACKING_COLUMNS,
        )
        == []
    )


def test_query_uses_minimum_number_of_sequences(spark, sample_dir, tokenizer_dir):
    rows = collect_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    packed_df = queries.best_fit_packing(spark, sample_dir)
    assert_rows(
        packed_df, queries.PACKING_COLUMNS[:5], expected_pieces(rows, tokenizer_dir)
    )
    token_counts = validate_and_count_tokens(packed_df, 4096)
    assert len(token_counts) == math.ceil(sum(token_counts) / 4096)
