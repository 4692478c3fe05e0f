"""Tests that estimates stay within their error bounds and robust means match a brute-force reference."""

import math

import numpy as np
import pytest

from farelake.plain_sql import get_statement
from farelake.plans.loading.inspection import estimate_distinct_values
from farelake.plans.loading.queries import approx_column_profile
from farelake.plans.tips.distribution import write_borough_sample
from farelake.plans.tips.queries import (
    approx_tip_quantiles,
    clipped_tip_means,
    sampled_borough_tips,
)
from farelake.plans.tips.rankings import rank_boroughs
from farelake.plans.traffic.queries import approx_distinct_routes
from farelake.sources.store import TripStore
from farelake.sources.tables import Tables
from tests import brute_force
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    make_df,
)


def read_tips_by_borough(data_dir):
    sql = f"SELECT borough, list(tip_amount) FROM ({get_statement('trips_with_borough')}) GROUP BY 1"
    return {
        borough: np.array(tips)
        for borough, tips in connect_duckdb(data_dir).sql(sql).fetchall()
    }


def test_tip_percentiles_are_within_rank_error_bound(spark, data_dir):
    tips = read_tips_by_borough(data_dir)
    result = collect_rows(approx_tip_quantiles(spark, data_dir))
    expected_counts = [
        (borough, pct, len(tips[borough])) for borough in tips for pct in (50, 90, 99)
    ]
    assert_same_rows([row[:3] for row in result], expected_counts)
    for borough, pct, count, estimate in result:
        assert (tips[borough] < estimate).sum() <= (pct / 100 + 0.001) * count + 1
        assert (tips[borough] <= estimate).sum() >= (pct / 100 - 0.001) * count - 1


def test_distinct_routes_from_monthly_sketches(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT period, count(*), count(DISTINCT (pulocationid, dolocationid))
           FROM (SELECT *, unnest([strftime(source_month, '%Y-%m'), strftime(source_month, '%Y'), 'all']) AS period
                 FROM stored_trips)
           GROUP BY period"""
    )
    expected = [
        (period, trips, pytest.approx(routes, rel=0.03))
        for period, trips, routes in sorted(exact.fetchall())
    ]
    assert sorted(collect_rows(approx_distinct_routes(spark, data_dir))) == expected


def test_distinct_values_per_column(spark, data_dir):
    raw_pdf = (
        connect_duckdb(data_dir)
        .sql("SELECT * EXCLUDE (row_id, source_month) FROM raw_trips")
        .df()
    )
    expected = [
        (name, raw_pdf[name].count(), pytest.approx(raw_pdf[name].nunique(), rel=0.03))
        for name in sorted(raw_pdf)
    ]
    assert sorted(collect_rows(approx_column_profile(spark, data_dir))) == expected


def test_profile_counts_empty_strings_and_infinity_but_not_nan(spark):
    rows = [
        ("", 0.0, None),
        (" ", -0.0, None),
        ("y", NAN, None),
        ("Y", INF, None),
        (None, None, None),
    ]
    profile_df = estimate_distinct_values(
        make_df(spark, "flag string, `fee.net` double, unused int", rows)
    )
    assert collect_rows(profile_df) == [
        ("flag", 4, 4),
        ("fee.net", 3, 2),
        ("unused", 0, 0),
    ]


def test_stratified_sample_estimates_mean_tip_per_borough(spark, data_dir):
    tips = read_tips_by_borough(data_dir)
    result = collect_rows(sampled_borough_tips(spark, data_dir))
    assert len(result) == len(tips)
    for borough, trip_count, sample_size, estimate in result:
        assert (trip_count, sample_size) == (
            len(tips[borough]),
            min(trip_count, max(200, math.ceil(trip_count / 10))),
        )
        tolerance = (
            1e-9
            if sample_size == trip_count
            else 4 * tips[borough].std() / math.sqrt(sample_size)
        )
        assert estimate == pytest.approx(tips[borough].mean(), abs=tolerance)


def test_reports_can_read_written_sample(spark, sample_dir, tmp_path):
    tables = Tables(spark, sample_dir)
    sample_df = write_borough_sample(
        tables.stored_trips, tables.taxi_zones, str(tmp_path / "sample")
    )
    assert (
        sample_df.select(tables.stored_trips.columns)
        .exceptAll(tables.stored_trips)
        .isEmpty()
    )
    result = rank_boroughs(
        TripStore(spark, str(tmp_path / "sample")).trips(), tables.taxi_zones
    )
    assert_same_rows(result, rank_boroughs(sample_df, tables.taxi_zones))


def test_clipped_means_match_brute_force(spark, data_dir):
    tips_by_zone = (
        connect_duckdb(data_dir)
        .sql("SELECT dolocationid, list(tip_amount) FROM stored_trips GROUP BY 1")
        .fetchall()
    )
    expected = [(zone, *brute_force.clipped_mean(tips)) for zone, tips in tips_by_zone]
    assert_same_rows(clipped_tip_means(spark, data_dir), expected)
