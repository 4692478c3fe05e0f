"""Test the generic operators against brute-force reference implementations on skewed data."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.errors import SchemaMismatchError
from farelake.operators import timeline
from farelake.operators.clipping import sigma_clipped_means
from farelake.operators.joins import fits_broadcast, join_lookup
from farelake.operators.ordered import add_running_sums
from farelake.operators.proximity import group_by_proximity
from farelake.operators.quantiles import Quantile, compute_exact_quantiles
from farelake.operators.regression import fit_least_squares
from farelake.operators.sampling import stratified_sample
from farelake.operators.unions import union_all
from farelake.runtime.session import session_settings
from tests import brute_force
from tests.helpers import INF, assert_same_rows, collect_rows, make_df


def sample_skewed_key(rng):
    return rng.choice(["hot"] * 6 + ["a", "b", None])


def union_probes_and_candidates(probes, candidates):
    return probes.withColumn("is_offer", F.lit(False)).union(
        candidates.withColumn("is_offer", F.lit(True))
    )


def group_by_key(rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return groups


@pytest.mark.usefixtures("as_if_large")
class TestOnLargeGroups:
    def test_running_sums(self, spark):
        rng = random.Random(1)
        rows = [
            (sample_skewed_key(rng), position, rng.randint(-3, 9))
            for position in range(2000)
        ]
        totals, expected = Counter(), []
        for key, position, weight in rows:
            expected.append((key, position, weight, totals[key]))
            totals[key] += weight
        result = add_running_sums(
            make_df(spark, "key string, place int, w long", rows[::-1]),
            ["key"],
            ["place"],
            ["w"],
        )
        assert_same_rows(result, [(*row, totals[row[0]]) for row in expected])
        hot_key_rows = collect_rows(
            result.withColumn("task", F.spark_partition_id()).filter("key = 'hot'"),
            "task",
            "w_before",
        )
        assert len({partition_id for partition_id, _ in hot_key_rows}) > 1

    def test_burst_within_one_time_bucket_is_spread_across_partitions(self, spark):
        # Both operators use time buckets of width 24,000 here, and the burst lies well inside the first one.
        burst = spark.range(8000, 16_000).selectExpr("1 AS key", "id AS at")
        for result in (
            timeline.count_neighbours(burst, ["key"], 1000),
            timeline.compute_time_to_next_event(
                union_probes_and_candidates(burst, burst), ["key"], 24_000
            ),
        ):
            assert (
                result.groupBy(F.spark_partition_id())
                .agg(F.max(result.columns[-1]))
                .count()
                > 2
            )

    def test_quantiles(self, spark):
        rng = random.Random(2)
        rows = [
            (sample_skewed_key(rng), rng.choice([0.0, -0.0, 2.5, rng.gauss(0, 9)]))
            for _ in range(3000)
        ]
        rows += [("single", 4.0), *[("even", value) for value in (1.0, 2.0, 3.0, 10.0)]]
        probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
        quantiles = {
            f"q{n}": Quantile("value", probability)
            for n, probability in enumerate(probabilities)
        }
        assert_same_rows(
            compute_exact_quantiles(
                make_df(spark, "key string, value double", rows),
                ["key"],
                quantiles,
                "rows",
            ),
            [
                (key, len(values), *np.quantile(values, probabilities).tolist())
                for key, values in group_by_key(rows).items()
            ],
        )

    @pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
    def test_salted_join_matches_unsalted_join(self, spark, how):
        key_expr = "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 3 > 0 THEN id % 50 END AS key"
        facts = spark.range(20_000).selectExpr("id", key_expr)
        lookup = make_df(
            spark,
            "key long, label string",
            [(1, "hot"), (1, "twice"), (3, None), (None, "never")],
        )
        assert_same_rows(
            join_lookup(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
        )

    def test_salted_join_spreads_hot_key_across_partitions(self, spark):
        facts = spark.range(40_000).selectExpr("id", "if(id % 4 > 0, 1, id) AS key")
        joined = join_lookup(
            facts, make_df(spark, "key long, label string", [(1, "hot")]), ["key"]
        )
        assert (
            joined.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 40_000 / 3
        )

    def test_stratified_sample_is_exact_and_independent_of_partitioning(self, spark):
        df = spark.range(30_000).selectExpr(
            "id", "CASE WHEN id < 7 THEN 'few' WHEN id % 3 > 0 THEN 'hot' END AS key"
        )

        def collect_sample(source):
            return collect_rows(
                stratified_sample(
                    source,
                    ["key"],
                    "id",
                    lambda n: F.greatest(F.ceil(n / 4), F.lit(10)),
                )
            )

        sample = collect_sample(df)
        sample_counts = Counter((key, size) for _, key, size in sample)
        assert sample_counts == {
            ("few", 7): 7,
            ("hot", 19_996): 4999,
            (None, 9997): 2500,
        }
        assert len({row[0] for row in sample}) == len(sample)
        assert np.mean([row[0] for row in sample]) == pytest.approx(15_000, abs=400)
        assert_same_rows(collect_sample(df.repartition(5)), sample)


def test_quantiles_with_infinite_values(spark):
    rows = [(1, 1.0), (1, 2.0), (1, INF), (2, -INF), (2, 5.0), (3, INF), (3, INF)]
    quantiles = {"median": Quantile("value", 0.5), "p90": Quantile("value", 0.9)}
    result = compute_exact_quantiles(
        make_df(spark, "key int, value double", rows), ["key"], quantiles, "rows"
    )
    assert_same_rows(result, [(1, 3, 2.0, INF), (2, 2, -INF, -INF), (3, 2, INF, INF)])


def test_broadcast_decision_uses_measured_size_in_bytes(spark):
    wide_df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS label")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4KB"}):
        assert fits_broadcast(wide_df.select("id"))
        assert not fits_broadcast(wide_df, max_rows=10)
        assert not fits_broadcast(spark.range(1000))


def test_union_keeps_duplicates_and_rejects_type_mismatches(spark):
    df = make_df(spark, "a int, b string", [(1, "x")])
    assert collect_rows(union_all([df, df.select("b", "a")])) == [(1, "x"), (1, "x")]
    with pytest.raises(SchemaMismatchError):
        union_all([df, make_df(spark, "a long, b string", [])])


@pytest.mark.usefixtures("at_any_size")
def test_time_to_next_event(spark):
    rng = random.Random(3)
    probes, candidates = (
        [(rng.choice([1, 1, 2]), rng.randint(-400, 400)) for _ in range(n)]
        for n in (400, 90)
    )
    events = union_probes_and_candidates(
        *(make_df(spark, "key int, at long", rows) for rows in (probes, candidates))
    )
    result = timeline.compute_time_to_next_event(events, ["key"], 10)
    expected = [
        (
            key,
            event_time,
            count,
            min(
                (
                    t - event_time
                    for k, t in candidates
                    if k == key and 0 < t - event_time <= 10
                ),
                default=None,
            ),
        )
        for (key, event_time), count in Counter(probes).items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.usefixtures("at_any_size")
def test_count_neighbours(spark):
    rng = random.Random(4)
    events = [(rng.choice([1, 1, 2]), rng.randint(-300, 300)) for _ in range(400)] + [
        (1, 0)
    ] * 200
    pair_counts = Counter(
        min(a, b)
        for a, b in combinations(events, 2)
        if a[0] == b[0] and abs(a[1] - b[1]) <= 3
    )
    expected = [
        (
            key,
            event_time,
            count,
            sum(k == key and abs(t - event_time) <= 3 for k, t in events) > 1,
            pair_counts[key, event_time],
        )
        for (key, event_time), count in Counter(events).items()
    ]
    rows = [(*event, event_id) for event_id, event in enumerate(events)]
    with_duplicates = make_df(spark, "key int, at long, number int", rows + rows[:50])
    assert_same_rows(timeline.count_neighbours(with_duplicates, ["key"], 3), expected)


@pytest.mark.parametrize("period", [50, 5000])
@pytest.mark.usefixtures("at_any_size")
def test_peak_concurrency(spark, period):
    rng = random.Random(5)
    starts = [rng.randint(-30, 30) * period // 10 for _ in range(60)]
    intervals = [
        (start, start + rng.choice([1, period // 10, period, 3 * period]))
        for start in starts
    ]
    concurrency = Counter(
        instant for start, end in intervals for instant in range(start, end)
    )
    counts_by_window = group_by_key(
        (instant // period, (count, -instant)) for instant, count in concurrency.items()
    )
    expected = [
        (count, -negated_instant)
        for count, negated_instant in map(max, counts_by_window.values())
    ]
    assert_same_rows(
        timeline.compute_peak_concurrency(
            make_df(spark, "start long, end long", intervals), period
        ),
        expected,
    )


@pytest.mark.usefixtures("at_any_size")
def test_proximity_groups(spark):
    rng = random.Random(6)
    points = [
        (rng.choice([1, 2]), rng.randint(-60, 60), rng.randint(-60, 60))
        for _ in range(500)
    ]
    points += (
        [(3, 5 * step, -5 * step) for step in range(300)]
        + [(4, 0, 0)] * 300
        + [(4, 6, 0), (5, 1199, 0)]
    )
    rows = [
        (row_id, *point)
        for row_id, point in zip(rng.sample(range(10**6), len(points)), points)
    ]
    edges = [
        (src, dst)
        for (src, key, x, y), (dst, other_key, other_x, other_y) in combinations(
            rows, 2
        )
        if key == other_key and abs(x - other_x) <= 5 and abs(y - other_y) <= 5
    ]
    component_ids = brute_force.components(edges)
    sizes = Counter(component_ids.values())
    result = group_by_proximity(
        make_df(spark, "id long, key int, x long, y long", rows), ["key"], 5
    )
    assert_same_rows(
        result,
        [(row_id, group, sizes[group]) for row_id, group in component_ids.items()],
    )


@pytest.mark.usefixtures("at_any_size")
def test_sigma_clipping_iterates_until_convergence(spark):
    rng = random.Random(7)
    rows = [(1, rng.gauss(0, 1)) for _ in range(200)] + [
        (1, 4.0**power) for power in range(2, 22)
    ]
    rows += (
        [(2, 0.1)] * 50
        + [(3, 5.0)]
        + [(4, 1e9 + rng.choice([0, 0.01])) for _ in range(99)]
        + [(4, 1e9 + 1)]
    )
    expected = [
        (key, *brute_force.clipped_mean(values))
        for key, values in group_by_key(rows).items()
    ]
    assert expected[0][3] > 8
    assert_same_rows(
        sigma_clipped_means(
            make_df(spark, "key int, v double", rows), ["key"], "v", 3.0, 0.001
        ),
        expected,
    )


def test_least_squares_matches_reference_and_returns_null_for_degenerate_input(spark):
    rng = random.Random(8)
    valid_rows = [(1e6 + rng.random(), rng.random(), rng.random()) for _ in range(200)]
    rows = [("good", *row) for row in valid_rows]
    rows += [("constant", 0.1, b, y) for _, b, y in valid_rows] + [
        ("collinear", 3 * b + 1, b, y) for _, b, y in valid_rows
    ]
    rows += [("infinite", *row) for row in [*valid_rows, (INF, 1.0, 1.0)]]
    fits = fit_least_squares(
        make_df(spark, "key string, a double, b double, y double", rows),
        ["key"],
        ["a", "b"],
        "y",
    )
    result = {key: fit for key, _, *fit in collect_rows(fits)}
    assert result.pop("good") == pytest.approx(
        brute_force.linear_fit(np.array(valid_rows)), rel=1e-6
    )
    assert result == dict.fromkeys(["constant", "collinear", "infinite"], [None] * 4)
