"""Tests for base quality metrics, CRF decoding and training, and accuracy on held-out labels."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.llm import queries
from farelake.llm.crf import ChainCrf
from farelake.llm.quality import (
    UNTRAINED_LABELLER,
    evaluate_quality,
    train_line_labeller,
)
from tests.helpers import collect_rows, make_df
from tests.llm import brute_force, corpora
from tests.llm.corpora import assert_rows, documents, numbered, generate_text

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def generate_menu_text(seed, word_count):
    return " | ".join(generate_text(seed, word_count).split())


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(7, 3))
    labellings = np.array(list(product([0, 1], repeat=7)))
    scores = labellings @ features @ crf.weights + crf.transitions[
        labellings[:, :-1], labellings[:, 1:]
    ].sum(1)
    decoded = crf.decode(np.tile(features, (2, 1)), np.array([0, 7, 7, 14]))
    assert decoded.tolist() == labellings[scores.argmax()].tolist() * 2
    assert crf.marginals(features[None])[0][0] == pytest.approx(
        np.exp(scores) @ labellings / np.exp(scores).sum()
    )


def test_crf_training_learns_label_transitions():
    rng = np.random.default_rng(0)
    labels = np.cumsum(rng.random((600, 20)) < 0.08, axis=1) % 2
    features = np.stack(
        [np.ones(labels.shape), labels + rng.normal(0, 0.7, labels.shape)], axis=2
    )
    crf = ChainCrf(np.zeros(2), np.zeros((2, 2))).fitted(features[:400], labels[:400])
    decoded = crf.decode(features[400:].reshape(-1, 2), np.arange(0, 4001, 20))
    baseline = features[400:, :, 1].ravel() > 0.5
    assert (decoded == labels[400:].ravel()).mean() > (
        baseline == labels[400:].ravel()
    ).mean() + 0.1


def test_base_rule_thresholds(spark):
    filler = [f"w{i}" for i in range(40)]
    texts = [
        filler[:9],
        filler[:10],
        [*"abcde", *filler, *"abcde"],
        [*"abcde", *filler[1:], *"abcde"],
    ]
    result = evaluate_quality(numbered(spark, map(" ".join, texts)), UNTRAINED_LABELLER)
    expected = [(9, 0, True), (10, 0, False), (50, 10, False), (49, 10, True)]
    assert_rows(result, ["n_words", "n_repeat_words", "base_failed"], expected)


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = corpora.make_edge_case_rows() + [(30, "a <b>\n\n \n \na <b>\na <b> \na <b>")]
    result = evaluate_quality(
        corpora.add_conflicting_columns(documents(spark, rows)), UNTRAINED_LABELLER
    )
    assert_rows(
        result,
        METRIC_COLUMNS,
        [(doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in rows],
    )
    assert result.filter("kept = base_failed").isEmpty()
    corpora.assert_columns_preserved(result, "kept", "n_words")


@pytest.mark.parametrize(
    "texts", [[], [None], [generate_text(1, 50), generate_text(2, 50)]]
)
def test_falls_back_to_heuristics_without_both_label_classes(spark, texts):
    labels_df = make_df(
        spark, "doc_id long, quality int", [(0, 1), (0, 1), (1, None), (None, 0)]
    )
    labeller = train_line_labeller(numbered(spark, texts), labels_df)
    assert labeller is UNTRAINED_LABELLER
    assert collect_rows(evaluate_quality(numbered(spark, texts), labeller), "kept") == [
        (bool(text),) for text in texts
    ]


def test_held_out_labels_and_mixed_documents(spark, data_root):
    docs_df, labels_df = (
        queries.read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 2 == 0
    labeller = train_line_labeller(docs_df, labels_df.filter(~is_held_out))
    scored_df = evaluate_quality(
        docs_df.join(labels_df.filter(is_held_out), "doc_id"), labeller
    ).filter("not base_failed")
    retention_rates = dict(
        collect_rows(scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert retention_rates[1] > 0.95 and retention_rates[0] < 0.3

    article = generate_text(1, 80).replace("\n", " ")
    mixed_df = numbered(
        spark,
        [
            f"{generate_menu_text(2, 9)}\n{generate_menu_text(3, 9)}\n{article}",
            f"{generate_menu_text(4, 200)}\n{article}",
        ],
    )
    assert_rows(
        evaluate_quality(mixed_df, labeller),
        ["boilerplate_lines", "kept"],
        [([0, 1], True), ([0], False)],
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = collect_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in rows
    ]
    assert_rows(queries.quality_rules(spark, sample_dir), METRIC_COLUMNS, expected)
