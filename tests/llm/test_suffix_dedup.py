"""Tests for exact byte-level deduplication using merged Burrows-Wheeler transforms (BWT)."""

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import bwt, queries, suffix_dedup
from farelake.llm.anchors import find_anchored_runs
from farelake.llm.suffix_dedup import remove_repeated_bytes
from farelake.llm.support.arrays import from_binary
from tests.helpers import collect_rows
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    assert_rows,
    documents,
    replace_random_words,
    numbered,
    generate_text,
)

COLUMNS = ["doc_id", "n_bytes", "n_removed", "removed", "kept_bytes"]
STRINGS = st.lists(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=25).map(bytes),
    min_size=1,
    max_size=5,
)


def transform(strings):
    return bwt.transform(*from_binary(pa.array(strings, pa.binary())))


def sorted_suffixes(strings):
    return sorted(
        (string[pos:], index, pos)
        for index, string in enumerate(strings)
        for pos in range(len(string) + 1)
    )


def expected_rows(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    return [
        (
            doc_id,
            len(data),
            len(removed),
            brute_force.positions_to_intervals(removed),
            bytes(b for i, b in enumerate(data) if i not in removed),
        )
        for (doc_id, _), data, removed in zip(
            rows, texts, brute_force.find_repeated_positions(texts, width)
        )
    ]


@settings(deadline=None, database=None)
@given(STRINGS)
def test_bwt_returns_symbols_preceding_sorted_suffixes(strings):
    expected = [
        strings[index][pos - 1] + 1 if pos else 0
        for _, index, pos in sorted_suffixes(strings)
    ]
    assert transform(strings).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 30))
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    merge = bwt.BwtMerge([transform(strings) for strings in shards], depth)
    rows = [
        suffix[:depth]
        for strings in shards
        for suffix, _, _ in sorted_suffixes(strings)
    ]
    merged = [rows[row] for row in merge.interleave]
    assert merged == sorted(rows)
    assert merge.common_prefix[1:-1].tolist() == [
        len(commonprefix(pair)) for pair in zip(merged, merged[1:])
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.data(), st.integers(1, 12))
def test_duplicate_windows_are_candidates_and_share_one_anchor(data, width):
    choices = data.draw(st.integers(1, width))
    texts = data.draw(
        st.lists(st.text("ab", min_size=width, max_size=60), min_size=1, max_size=4)
    )
    runs = find_anchored_runs(width, choices, pa.array(texts)).to_pylist()
    window_counts = Counter(
        text[pos : pos + width]
        for text in texts
        for pos in range(len(text) - width + 1)
    )
    core_counts = Counter(run["core"] for text_runs in runs for run in text_runs)
    candidates = {
        (index, pos, text[pos : pos + width], run["anchor"])
        for index, (text, text_runs) in enumerate(zip(texts, runs))
        for run in text_runs
        if run["echoes"] or core_counts[run["core"]] > 1
        for pos in range(run["start"], run["stop"] - width + 1)
    }
    window_anchor_counts = Counter(
        (window, anchor)
        for _, _, window, anchor in candidates
        if window_counts[window] > 1
    )
    expected = [(window, count) for window, count in window_counts.items() if count > 1]
    assert sorted(
        (window, count) for (window, _), count in window_anchor_counts.items()
    ) == sorted(expected)


def test_shared_half_window_passage_produces_no_common_core():
    passage = generate_text(1, 60).encode()[:200]
    texts = [
        generate_text(seed, 200).encode()
        + passage
        + generate_text(seed + 1, 200).encode()
        for seed in (2, 4)
    ]
    first, second = (
        {run["core"] for run in runs}
        for runs in find_anchored_runs(400, 350, pa.array(texts)).to_pylist()
    )
    assert not first & second


def test_removes_overlapping_repeats_and_may_split_multibyte_characters(spark):
    result = remove_repeated_bytes(
        numbered(spark, ["xaaaaay", "1abcé", "2abcè", "ab", "cd", "abcd"]), 4
    )
    expected = [("xy", 1), ("1�", 1), ("2�", 1), ("ab", 0), ("cd", 0), ("abcd", 0)]
    assert_rows(result, ["text", "n_spans"], expected)


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = corpora.make_edge_case_rows()
    result = remove_repeated_bytes(
        corpora.add_conflicting_columns(documents(spark, rows))
    )
    assert_rows(result, COLUMNS, expected_rows(rows, 400))
    corpora.assert_columns_preserved(result, "removed")


@pytest.mark.parametrize("width", [14, 120])
def test_splitting_skewed_anchors_finds_all_duplicates(spark, monkeypatch, width):
    monkeypatch.setattr(suffix_dedup, "SEGMENTS_PER_ANCHOR", 3)
    rng = random.Random(width)
    texts = ["".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(100)]
    texts += [
        generate_text(seed, 12)
        + replace_random_words(generate_text(0, 60), seed, seed % 3)
        + generate_text(-seed, 9)
        for seed in range(1, 80)
    ]
    rows = list(enumerate(texts))
    assert_rows(
        remove_repeated_bytes(documents(spark, rows), width),
        COLUMNS,
        expected_rows(rows, width),
    )


def test_document_with_many_slices_fits_in_memory(spark, monkeypatch):
    """Guard against copying the full text for every slice, which would take 16 GB."""
    monkeypatch.setattr(suffix_dedup, "_SLICE_BYTES", 256)
    # Synthetic random hex digits; only the passage is duplicated.
    rng = random.Random(0)
    passage, first, second = (
        rng.randbytes(length // 2).hex() for length in (1000, 1_000_000, 1_000_000)
    )
    result = remove_repeated_bytes(
        numbered(spark, [f"{first}({passage}){second}[{passage}]"])
    )
    [(n_bytes, removed, text)] = collect_rows(result, "n_bytes", "removed", "text")
    assert n_bytes == 2_002_004
    assert removed == [
        {"start": 1_000_001, "stop": 1_001_001},
        {"start": 2_001_003, "stop": 2_002_003},
    ]
    assert text == f"{first}(){second}[]"


def test_empty_table(spark):
    assert collect_rows(remove_repeated_bytes(numbered(spark, [])), *COLUMNS) == []


def test_query_matches_brute_force(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    rows = collect_rows(
        queries.read_table(spark, tables_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in expected_rows(rows, 400)
    ]
    assert_rows(queries.suffix_array_dedup(spark, tables_dir), [], expected)


def test_query_uses_400_byte_threshold_regardless_of_word_count(spark, tmp_path):
    short, long = (" ".join(f"{letter}{i:03}" for i in range(80)) for letter in "ab")
    long += "."
    assert (len(short), len(long)) == (399, 400)
    texts = [f"( {short} )", f"[\t{short}\t]", f"( {long} )", f"[\t{long}\t]"]
    numbered(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = [
        (0, 403, 0, 0, texts[0]),
        (1, 403, 0, 0, texts[1]),
        (2, 404, 400, 1, "(  )"),
        (3, 404, 400, 1, "[\t\t]"),
    ]
    expected = [
        (*counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *counts, deduped_text in rows
    ]
    assert_rows(queries.suffix_array_dedup(spark, str(tmp_path)), [], expected)
