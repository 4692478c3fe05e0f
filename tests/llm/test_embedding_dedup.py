"""Tests that the pivot-based similarity join finds the same pairs as an all-pairs comparison."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import embedding_dedup, queries
from farelake.llm.embedding_dedup import Pivots, group_similar_vectors
from tests.helpers import INF, NAN, collect_rows, make_df
from tests.llm import brute_force, corpora
from tests.llm.corpora import assert_rows

COLUMNS = ["vec_id", "n_links", "component_id"]


def make_embeddings_df(spark, rows):
    return make_df(spark, "vec_id long, embedding array<double>", rows)


def expected_rows(rows, threshold=0.9):
    ids = [vec_id for vec_id, _ in rows]
    edges = brute_force.find_cosine_pairs([vector for _, vector in rows], threshold)
    degree = Counter(row for edge in edges for row in edge)
    return list(
        zip(
            ids,
            (degree[row] for row in range(len(ids))),
            brute_force.component_ids(ids, edges),
        )
    )


def test_threshold_is_inclusive_at_any_vector_magnitude(spark):
    rows = [
        (1, [1e300, 0.0]),
        (2, [4.0, 3.0]),
        (3, [3e-300, 4e-300]),
        (4, [4.0, -3.0000001]),
        (5, [-1.0, 0.0]),
    ]
    expected = [
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
        (4, 0, 4, True),
        (5, 0, 5, True),
    ]
    assert_rows(
        group_similar_vectors(make_embeddings_df(spark, rows), 0.8),
        [*COLUMNS, "kept"],
        expected,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [INF, 1.0]]
    rows = list(enumerate(invalid_vectors * 2)) + [(20, [1.0, 0.0])] * 2
    rows += [
        (None, [2.0, -0.0]),
        (None, [0.0, 1.0]),
        (21, [1.0, 0.0, 0.0]),
        (22, [1.0, 0.1, 0.0]),
        (23, [5.0]),
    ]
    result = group_similar_vectors(
        corpora.add_conflicting_columns(make_embeddings_df(spark, rows))
    )
    assert_rows(result, COLUMNS, expected_rows(rows))
    assert_rows(result.filter("not kept"), ["vec_id"], [(20,), (None,), (22,)])
    corpora.assert_columns_preserved(result, "kept")


@pytest.mark.parametrize("width, threshold", [(3, 0.99), (8, 0.9)])
def test_tiled_join_matches_brute_force_on_clusters_and_duplicates(
    spark, monkeypatch, as_if_large, width, threshold
):
    monkeypatch.setattr(embedding_dedup, "TILE_VALUES", 40 * width)
    rng = np.random.default_rng(width)
    scattered = rng.normal(size=(500, width))
    clustered = scattered[rng.integers(0, 3, 400)] + rng.normal(
        size=(400, width)
    ) * rng.uniform(0, 0.4, (400, 1))
    rows = list(
        enumerate(
            rng.permutation(
                np.concatenate([scattered, clustered, clustered[[0] * 100]])
            ).tolist()
        )
    )
    assert_rows(
        group_similar_vectors(make_embeddings_df(spark, rows), threshold),
        COLUMNS,
        expected_rows(rows, threshold),
    )


def test_only_vectors_near_a_boundary_are_replicated():
    batch = pa.record_batch(
        {
            "node": [1, 2, 3],
            "copies": [1, 1, 1],
            "vector": [[0.0, 1.0], [0.3, 1.0], [0.99, 1.0]],
        }
    )
    [assignments] = Pivots(np.eye(2), reach=0.2).place(iter([batch]))
    other_boundary, boundary, core = 0, 2, 3
    expected = [
        (1, core, True),
        (2, boundary, True),
        (2, core, False),
        (3, other_boundary, False),
        (3, boundary, True),
    ]
    assert (
        list(zip(*assignments.select(["node", "cell", "home"]).to_pydict().values()))
        == expected
    )


def test_empty_table(spark):
    assert (
        collect_rows(group_similar_vectors(make_embeddings_df(spark, [])), *COLUMNS)
        == []
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = collect_rows(
        queries.read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    assert_rows(
        queries.embedding_near_dedup(spark, sample_dir), COLUMNS, expected_rows(rows)
    )
