"""Tests for the main tip rankings on a dataset small enough to verify by hand."""

import math

import pytest

from farelake.plans.tips.distribution import compare_boroughs
from farelake.plans.tips.rankings import rank_boroughs, rank_zones
from farelake.schemas import ZONES
from tests.helpers import INF, collect_rows, make_stored_trips_df, make_df, make_trip

TIPS_BY_ZONE = {
    1: [10, 20],
    2: [1, 3],
    4: [0, -1],
    7: [8],
    56: [2],
    57: [4],
    265: [6],
    999: [7],
}


def make_tipped_trips_df(spark, tips_by_zone):
    return make_stored_trips_df(
        spark,
        [
            make_trip(dolocationid=zone, tip_amount=tip)
            for zone in tips_by_zone
            for tip in tips_by_zone[zone]
        ],
    )


@pytest.fixture
def zones(spark):
    rows = [
        (1, "Port", "Airfield"),
        (2, "East", "Bay"),
        (3, "North", "No trips"),
        (4, "Centre", "Square"),
    ]
    rows += [
        (7, "East", "Hill"),
        (56, "East", "Twin"),
        (57, "East", "Twin"),
        (265, "N/A", "Outside"),
    ]
    return make_df(spark, ZONES, rows)


def test_borough_averages_are_weighted_by_trip_count_and_sorted(spark, zones):
    ranking = collect_rows(
        rank_boroughs(make_tipped_trips_df(spark, TIPS_BY_ZONE), zones),
        "borough",
        "avg_tip",
    )
    assert ranking == [
        ("Port", 15),
        (None, 7),
        ("N/A", 6),
        ("East", 3.6),
        ("Centre", -0.5),
    ]


def test_ranking_keeps_zones_with_duplicate_or_missing_names(spark, zones):
    ranking = collect_rows(rank_zones(make_tipped_trips_df(spark, TIPS_BY_ZONE), zones))
    assert [row[0] for row in ranking] == [1, 7, 999, 265, 57, 2, 56, 4]
    assert ranking[2] == (999, 7, None, None)


def test_infinite_tips_propagate_to_mean(spark, zones):
    trips = make_tipped_trips_df(spark, {1: [1, INF], 2: [INF], 7: [-INF]})
    means = dict(collect_rows(rank_boroughs(trips, zones), "borough", "avg_tip"))
    assert means["Port"] == INF and math.isnan(means["East"])


def test_t_value_is_null_when_variance_is_zero(spark, zones):
    pairs = compare_boroughs(
        make_tipped_trips_df(
            spark, {1: [0.1] * 37, 2: [0.7] * 11, 7: [0.7] * 12, 4: [9]}
        ),
        zones,
    )
    assert collect_rows(pairs, "borough_a", "borough_b", "std_error", "t_value") == [
        ("East", "Port", 0, None)
    ]
