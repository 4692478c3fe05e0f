"""Tests that every query succeeds on empty tables, as found in a newly initialized data lake."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farelake.catalog import QUERIES

# Queries that return rows even for empty input: grand totals, one row per column, or one row per backfill month.
EMPTY_INPUT_ROW_COUNTS = {
    "tip_rollup_borough_zone": 1,
    "approx_distinct_routes": 1,
    "approx_column_profile": 16,
    "backfill_to_budget": 48,
}


@pytest.fixture(scope="module")
def empty_dir(awkward_dir, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), tables_dir / path.name)
    return str(tables_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
