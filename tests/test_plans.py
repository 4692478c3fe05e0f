"""Check physical plans directly, since run times on small inputs do not reveal inefficient plans."""

import re

import pytest

from farelake.catalog import QUERIES
from farelake.operators.cleaning import clean
from farelake.sources.store import TripStore
from farelake.sources.tables import Tables
from tests.helpers import make_stored_trips_df, make_trip


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan):
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name", ["avg_tip_by_location", "avg_tip_by_zone", "avg_tip_by_borough"]
)
def test_main_reports_prune_columns_and_aggregate_before_shuffle(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert "ReadSchema: struct<dolocationid:int,tip_amount:double>" in plan
    assert get_plan_operators(plan)[:3] == ["Scan", "HashAggregate", "Exchange"]
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", ["enrich_trips", "clean_trips", "file_manifest"])
def test_row_level_jobs_do_not_shuffle(spark, sample_dir, plan_of, name):
    assert "Exchange" not in get_plan_operators(
        plan_of(QUERIES[name](spark, sample_dir))
    )


def test_previews_apply_group_limit_before_shuffle(spark, sample_dir, plan_of):
    operators = get_plan_operators(
        plan_of(QUERIES["preview_raw_months"](spark, sample_dir))
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["card_tip_rate_by_distance"](spark, sample_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(payment_type,1\)", plan)


def test_strings_are_parsed_only_once(spark, sample_dir, plan_of):
    plan = plan_of(clean(Tables(spark, sample_dir).legacy_trips))
    assert "RLIKE" in plan and not re.search(r"Condition : .*RLIKE", plan)


def test_month_filter_prunes_store_partitions(spark, tmp_path, plan_of):
    make_stored_trips_df(spark, [make_trip()]).write.partitionBy(
        "source_month"
    ).parquet(str(tmp_path / "store"))
    march_trips = (
        TripStore(spark, str(tmp_path / "store"))
        .trips()
        .filter("source_month = DATE '2024-03-01'")
    )
    assert re.search(
        r"PartitionFilters: .*source_month#\d+ = 2024-03-01", plan_of(march_trips)
    )
