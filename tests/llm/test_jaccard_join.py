"""Tests that the token-group Jaccard join finds the same connected components as an all-pairs comparison."""

import random

import pytest

from farelake.llm import jaccard_join, queries
from farelake.llm.jaccard_join import group_near_duplicates
from tests.helpers import collect_rows
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    assert_rows,
    documents,
    replace_random_words,
    numbered,
    generate_text,
)

COLUMNS = ["doc_id", "n_shingles", "component_id"]


def expected_rows(rows, width, percent):
    ids = [doc_id for doc_id, _ in rows]
    sets = [brute_force.shingles(text, width) for _, text in rows]
    return list(
        zip(
            ids,
            map(len, sets),
            brute_force.component_ids(
                ids, brute_force.find_jaccard_pairs(sets, percent)
            ),
        )
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    texts = ["a b c d", "A B C D E", "b c d e", "b c d x", "É", "é"]
    result = group_near_duplicates(
        numbered(spark, texts), shingle_words=1, min_percent=80
    )
    assert_rows(
        result,
        [*COLUMNS, "kept"],
        [
            (0, 4, 0, True),
            (1, 5, 0, False),
            (2, 4, 0, False),
            (3, 4, 3, True),
            (4, 1, 4, True),
            (5, 1, 5, True),
        ],
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = corpora.make_edge_case_rows()
    result = group_near_duplicates(
        corpora.add_conflicting_columns(documents(spark, rows)), 4, 85
    )
    assert_rows(result, COLUMNS, expected_rows(rows, 4, 85))
    assert_rows(
        result.filter("not kept"),
        ["doc_id", "component_id"],
        [(5, 4), (10, 10), (None, 10)],
    )
    corpora.assert_columns_preserved(result, "kept")


@pytest.mark.parametrize("width, percent", [(1, 70), (4, 85)])
def test_clusters_split_across_groups_match_brute_force(
    spark, monkeypatch, as_if_large, width, percent
):
    monkeypatch.setattr(jaccard_join, "GROUP_SETS", 4)
    rng = random.Random(width)
    texts = [
        replace_random_words(
            generate_text(seed % 3, 70), seed, rng.randint(1, 14 // width)
        )
        for seed in range(240)
    ]
    texts += [
        " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(1, 12)))
        for _ in range(200)
    ]
    for seed in range(40):
        texts.append(
            replace_random_words(texts[-1] if seed else generate_text(9, 60), seed, 1)
        )
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result = group_near_duplicates(documents(spark, rows), width, percent)
    assert_rows(result, COLUMNS, expected_rows(rows, width, percent))


def test_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_open_groups = jaccard_join.open_groups

    def open_groups_spy(groups, pairs, percent):
        pair_counts.append(pairs.count())
        return original_open_groups(groups, pairs, percent)

    monkeypatch.setattr(jaccard_join, "GROUP_SETS", 8)
    monkeypatch.setattr(jaccard_join, "open_groups", open_groups_spy)
    result = group_near_duplicates(
        numbered(
            spark,
            [
                replace_random_words(generate_text(1, 200), seed, 1)
                for seed in range(1600)
            ],
        )
    )
    assert set(collect_rows(result, "component_id")) == {(0,)}
    assert sum(pair_counts) < 1600 / 8


def test_empty_table(spark):
    assert collect_rows(group_near_duplicates(numbered(spark, [])), *COLUMNS) == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = collect_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert_rows(
        queries.ngram_jaccard_join(spark, sample_dir),
        COLUMNS,
        expected_rows(rows, 4, 85),
    )
