"""Tests for PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import hashlib
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import queries
from farelake.llm.pii.boosting import (
    BoostedTrees,
    platt_scaling,
    sigmoid,
    threshold_for_precision,
)
from farelake.llm.pii.detector import Detector, default_detector
from farelake.llm.pii.examples import generate_synthetic_examples
from farelake.llm.pii.patterns import STRICT_KINDS, find_strict_spans
from farelake.llm.pii.redaction import redact_personal_data
from tests.helpers import collect_rows
from tests.llm import brute_force, corpora
from tests.llm.corpora import assert_rows, documents, numbered

FRAGMENTS = [
    *"a@.-+ (_é\n019",
    "a@b.c",
    "255",
    "256",
    "1.2.3",
    "4111 1111",
    "11111111",
    "+1 555",
]
REDACTIONS = {
    "\U0001f695 ann@example.com\n10.0.0.1, 4111 1111 1111 1111.": "\U0001f695 [EMAIL]\n[IP], [CARD].",
    "ring +1 (212) 555-0147 4111111111111111 today": "ring [PHONE] [CARD] today",
    "Reach me on (212) 555-0147 or ann [at] example [dot] org.": "Reach me on [PHONE] or [EMAIL].",
    "ann at example dot org": "[EMAIL]",
    "SSN: 219-09-9999, paid by amex 3782 822463 10005": "SSN: [NATIONAL_ID], paid by amex [CARD]",
    "to DE89 3704 0044 0532 0130 00 from 2001:db8::8a2e:370:7334": "to [IBAN] from [IP]",
    'log in with password="h7Kq2xw9!" now': 'log in with password="[SECRET]" now',
    "+1.22.33.44.55": "[PHONE]",
}
PII_FREE_TEXTS = [
    "Licensed under CC BY-NC 4.0. See version 3.2.1 of 2021-03-15 at 10:45:30.",
    "Between 1998-2004 the town grew to 1 250 000 people and spent 12345678.90 EUR.",
    "ISBN 978-3-161-48410-0, order number 4738291056, pi is 3.14159265.",
    "See commit 9fceb02d0ae598e95dc970b74767f19372d61af8, available at example.org.",
]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_brute_force(text):
    assert find_strict_spans(text) == brute_force.find_strict_pii(text)


def test_long_repetitive_inputs_take_linear_time():
    detector = default_detector()
    start_time = time.process_time()
    for line in (
        "a" * 300_000 + "@",
        "0" * 300_000 + ".1.1",
        "+1" + " " * 300_000,
        "a@" * 100_000,
        "a:" * 100_000,
    ):
        assert find_strict_spans(line) == []
        detector.select([line])
    assert time.process_time() - start_time < 10


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (3000, 4))
    labels = (features[:, 0] > 6) ^ (features[:, 2] > 2)
    trees = BoostedTrees.fit(features[:2000], labels[:2000], trees=10, depth=3)
    assert np.array_equal(trees.margin(features[2000:]) > 0, labels[2000:])


def test_calibration_and_thresholds():
    rng = np.random.default_rng(0)
    margin = rng.normal(0, 4, 20_000)
    labels = rng.random(len(margin)) < sigmoid(0.5 * margin - 1)
    assert platt_scaling(margin, labels) == pytest.approx((0.5, -1), abs=0.05)
    probabilities = np.array([0.4, 0.6, 0.7, 0.9])
    is_correct = np.array([True, False, True, True])
    assert [
        threshold_for_precision(probabilities, is_correct, precision)
        for precision in (0.6, 0.9)
    ] == [0.5, 0.7]
    with pytest.raises(ValueError, match="too few"):
        Detector.train([])


def test_precision_and_recall_on_unseen_examples(spark):
    lines, ground_truth = zip(*generate_synthetic_examples(2000, seed=1))
    rows = collect_rows(redact_personal_data(numbered(spark, lines)), "doc_id", "spans")
    actual = {
        (doc_id, span["kind"], span["start"], span["end"])
        for doc_id, spans in rows
        for span in spans
    }
    expected = {
        (doc_id, *span) for doc_id, spans in enumerate(ground_truth) for span in spans
    }
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


def test_redacts_pii_and_preserves_pii_free_text(spark):
    result = redact_personal_data(numbered(spark, [*REDACTIONS, *PII_FREE_TEXTS]))
    assert [text for _, text in sorted(collect_rows(result, "doc_id", "text"))] == [
        *REDACTIONS.values(),
        *PII_FREE_TEXTS,
    ]


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = corpora.make_edge_case_rows()
    result = redact_personal_data(
        corpora.add_conflicting_columns(documents(spark, rows))
    )
    assert_rows(
        result,
        ["doc_id", "text", "spans"],
        [(doc_id, text or "", []) for doc_id, text in rows],
    )
    corpora.assert_columns_preserved(result)
    assert collect_rows(redact_personal_data(numbered(spark, [])), "spans") == []


def test_query_matches_brute_force_and_preserves_strict_spans(spark, sample_dir):
    texts = dict(
        collect_rows(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    rows = collect_rows(queries.personal_data_spans(spark, sample_dir))
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        strict_spans = [
            ":".join(map(str, span))
            for span in brute_force.find_strict_pii(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in strict_spans) for kind in STRICT_KINDS
        ]
        assert digest == hashlib.sha256(",".join(strict_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in strict_spans
        ] == strict_spans
