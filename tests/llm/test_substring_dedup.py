"""Tests that substring deduplication removes every occurrence of a repeated word window and preserves other text."""

import random

import pytest

from farelake.llm import queries
from farelake.llm.substring_dedup import remove_repeated_passages
from tests.helpers import assert_matches_sql, collect_rows
from tests.llm import brute_force, corpora
from tests.llm.corpora import assert_rows, documents, numbered, generate_text


def assert_matches_brute_force(spark, rows, window):
    sequences = [tuple(brute_force.words(text)) for _, text in rows]
    expected = [
        (
            doc_id,
            len(words),
            len(removed),
            brute_force.positions_to_intervals(removed),
            [w for i, w in enumerate(words) if i not in removed],
        )
        for (doc_id, _), words, removed in zip(
            rows, sequences, brute_force.find_repeated_positions(sequences, window)
        )
    ]
    result = remove_repeated_passages(documents(spark, rows), window)
    actual = collect_rows(result, "doc_id", "n_words", "n_removed", "removed", "text")
    assert sorted(
        repr((*row[:4], brute_force.words(row[4]))) for row in actual
    ) == sorted(map(repr, expected))


def test_removes_all_occurrences_and_preserves_surrounding_whitespace(spark):
    result = remove_repeated_passages(
        numbered(spark, ["a b c d\ne", "x\ta  b\nc y b c d", "a b C"]), window=3
    )
    assert_rows(
        result,
        ["doc_id", "text", "n_removed"],
        [(0, "\ne", 4), (1, "x\t y ", 6), (2, "a b C", 0)],
    )


def test_windows_use_original_text_and_respect_document_boundaries(spark):
    result = remove_repeated_passages(
        numbered(spark, ["p x y q", "x y", "p q", "r", "s", "r s"]), window=2
    )
    assert_rows(
        result,
        ["doc_id", "n_removed"],
        [(0, 2), (1, 2), (2, 0), (3, 0), (4, 0), (5, 0)],
    )


def test_edge_case_rows(spark):
    assert_matches_brute_force(spark, corpora.make_edge_case_rows(), 35)


@pytest.mark.parametrize("window", [1, 9])
def test_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(150)]
    assert_matches_brute_force(spark, list(enumerate(texts)), window)


def test_frequent_passage_with_multi_stage_shuffle(spark, monkeypatch):
    monkeypatch.setattr("farelake.llm.support.parcels.FAN_OUT", 3)
    texts = [
        f"{generate_text(seed, 20)} {generate_text(seed % 3 and seed + 1000, 40)}"
        for seed in range(1, 400)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 35)


def test_empty_table_and_conflicting_columns(spark):
    assert (
        collect_rows(remove_repeated_passages(numbered(spark, [])), "n_removed") == []
    )
    conflicting_df = corpora.add_conflicting_columns(
        documents(spark, [(1, "a"), (1, "a")])
    )
    corpora.assert_columns_preserved(
        remove_repeated_passages(conflicting_df), "removed", "n_words"
    )


def test_query_matches_sql(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    assert_matches_sql(
        queries.substring_dedup(spark, tables_dir), "substring_dedup", tables_dir
    )
