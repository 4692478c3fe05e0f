"""Tests comparing graph algorithms with exact solutions on edge-case graphs and the sample trips."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from farelake.operators.communities import find_communities
from farelake.operators.components import connected_components
from farelake.operators.pagerank import pagerank
from farelake.operators.shortest_paths import shortest_paths
from farelake.plans.traffic import queries
from tests import brute_force
from tests.helpers import assert_same_rows, connect_duckdb, collect_rows, make_df

ROUTE_COUNTS_SQL = (
    "SELECT pulocationid, dolocationid, count(*) FROM stored_trips GROUP BY ALL"
)


@pytest.mark.usefixtures("at_any_size")
def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(1000), 200)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(2000, 2300)),
        (7000, 7001),
        (7001, 7000),
    ]
    result = connected_components(
        make_df(spark, "src long, dst long", [*edges, (9000, 9000)])
    )
    assert_same_rows(result, brute_force.components(edges).items())


@pytest.mark.usefixtures("at_any_size")
def test_pagerank_handles_self_loops_and_dangling_nodes(spark):
    edges = [
        (1, 1, 2),
        (1, 2, 1),
        (1, -3, 5),
        (2, 1, 1),
        (2, -3, 1),
        (2, 5, 2),
        (4, 1, 1),
        (4, 5, 3),
    ]
    scores = dict(
        collect_rows(pagerank(make_df(spark, "src int, dst int, weight long", edges)))
    )
    assert scores == pytest.approx(brute_force.pagerank(edges), abs=1e-9)


def test_zone_pagerank_matches_brute_force(spark, sample_dir):
    expected = brute_force.pagerank(
        connect_duckdb(sample_dir).sql(ROUTE_COUNTS_SQL).fetchall()
    )
    assert dict(
        collect_rows(queries.zone_pagerank(spark, sample_dir))
    ) == pytest.approx(expected, rel=1e-7)


@pytest.mark.usefixtures("at_any_size")
def test_shortest_paths_break_ties_by_hop_count_and_handle_long_chains(spark):
    rng = random.Random(2)
    random_edge_costs = {
        (rng.randrange(15), rng.randrange(15)): rng.randint(1, 3) for _ in range(45)
    }
    edges = [(*pair, cost) for pair, cost in random_edge_costs.items()]
    edges += [(node, node + 1, 2) for node in range(100, 140)] + [
        (100, 140, 81),
        (100, 110, 20),
    ]
    result = shortest_paths(make_df(spark, "src int, dst int, cost long", edges))
    assert_same_rows(result, brute_force.shortest_paths(edges))


def test_fastest_zone_paths_match_brute_force(spark, sample_dir):
    edges = connect_duckdb(sample_dir).sql(
        """SELECT pulocationid, dolocationid, median(seconds)
           FROM (SELECT *, epoch(tpep_dropoff_datetime - tpep_pickup_datetime) AS seconds FROM stored_trips)
           WHERE seconds BETWEEN 60 AND 10800 GROUP BY ALL HAVING count(*) >= 3"""
    )
    assert_same_rows(
        queries.fastest_zone_paths(spark, sample_dir),
        brute_force.shortest_paths(edges.fetchall()),
    )


@pytest.mark.parametrize(
    "seeds", [None, [(node, str(node // 2)) for node in range(10)]]
)
def test_finds_communities_with_missing_or_incorrect_seed_labels(spark, seeds):
    cliques = [range(0, 5), range(5, 10), range(10, 14)]
    edges = [(*pair, 4) for clique in cliques for pair in combinations(clique, 2)] + [
        (4, 5, 1),
        (10, 9, 1),
    ]
    labels = seeds and make_df(spark, "node int, label string", seeds)
    result = find_communities(
        make_df(spark, "src int, dst int, weight long", edges), labels
    )
    assert dict(collect_rows(result, "node", "community")) == {
        node: clique[0] for clique in cliques for node in clique
    }


def test_zone_community_modularity_meets_borough_baseline_and_is_locally_optimal(
    spark, sample_dir
):
    conn = connect_duckdb(sample_dir)
    edges = [
        edge for edge in conn.sql(ROUTE_COUNTS_SQL).fetchall() if edge[0] != edge[1]
    ]
    boroughs = dict(conn.sql("SELECT location_id, borough FROM taxi_zones").fetchall())
    result = collect_rows(queries.zone_communities(spark, sample_dir))

    weighted_degrees = Counter()
    for src, dst, trip_count in edges:
        weighted_degrees.update({src: trip_count, dst: trip_count})
    assert {zone: trip_count for zone, trip_count, _ in result} == weighted_degrees
    labels = {zone: community for zone, _, community in result}
    assert all(
        community == min(zone for zone in labels if labels[zone] == community)
        for community in labels.values()
    )
    borough_labels = {zone: boroughs.get(zone) for zone in labels}
    assert brute_force.modularity(edges, labels) >= brute_force.modularity(
        edges, borough_labels
    )
    assert brute_force.max_modularity_gain(edges, labels) <= 1e-6
