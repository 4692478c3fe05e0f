"""Tests for the array helpers and corpus-wide counting shared by the operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm.support import counting
from farelake.llm.support.arrays import label_components, merge_intervals
from farelake.llm.support.hashing import FIRST_BASE, RabinKarp
from farelake.llm.support.texts import Texts
from tests.llm import brute_force

SMALL_INTS = st.integers(0, 19)


def columns(rows, num_columns):
    return np.array(rows, np.int64).reshape(-1, num_columns).T


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text(" \t\n\x0b\x1c\xa0aé")))
def test_word_splitting_respects_text_boundaries(texts):
    words = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    actual = [
        words.data[start:stop].tobytes().decode()
        for start, stop in zip(words.starts, words.stops)
    ]
    assert [actual[a:b] for a, b in zip(words.offsets, words.offsets[1:])] == list(
        map(brute_force.words, texts)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-2, 2), SMALL_INTS, st.integers(1, 6))))
def test_merge_intervals_returns_maximal_intervals(rows):
    keys, starts, lengths = columns(rows, 3)
    expected = [
        (key, interval["start"], interval["stop"])
        for key in range(-2, 3)
        for interval in brute_force.positions_to_intervals(
            {
                start + n
                for row_key, start, length in rows
                if row_key == key
                for n in range(length)
            }
        )
    ]
    assert list(zip(*merge_intervals(keys, starts, starts + lengths))) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(SMALL_INTS, SMALL_INTS)))
def test_connected_components_match_brute_force(edges):
    assert label_components(
        20, *columns(edges, 2)
    ).tolist() == brute_force.component_ids(range(20), edges)


def test_rolling_hash_matches_polynomial():
    values = [3, 2**64 - 1, 0, 7, 3, 2**64 - 1]
    polynomials = [
        (a * FIRST_BASE**2 + b * FIRST_BASE) % 2**64 for a, b in zip(values, values[1:])
    ]
    hashes = RabinKarp(np.array(values, np.uint64))
    assert hashes.windows(2).tolist() == [value ^ value >> 32 for value in polynomials]
    assert len(hashes.windows(7)) == len(hashes.windows(70)) == 0


@pytest.mark.parametrize("highest", [5, 10_000])
def test_bucket_emits_frequent_fingerprints_early_without_data_loss(
    monkeypatch, highest
):
    monkeypatch.setattr(counting, "HIGHEST_COUNT", highest)
    blocks = np.random.default_rng(0).zipf(1.3, (60, 30)).astype(np.uint64)
    requests = (
        counting._build_count_requests(
            counting.Occurrences(block, block, np.zeros(30, int), np.arange(30)),
            np.array([key]),
            1,
        )
        for key, block in enumerate(blocks)
    )
    responses = list(counting._build_count_responses(requests))
    repeats = counting._resolve_repeats(np.concatenate(responses))

    totals = Counter(blocks.ravel())
    expected = [
        (*index, min(totals[value], highest))
        for index, value in np.ndenumerate(blocks)
        if totals[value] > 1
    ]
    assert sorted(zip(repeats.key, repeats.place, repeats.count)) == expected
    assert repeats.sizes.tolist() == [30] * 60
    assert (len(responses) > 1) == (highest == 5)
