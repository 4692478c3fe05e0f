"""Tests that each query with a reference SQL statement returns the same schema and rows as that statement."""

import pytest

from farelake import plain_sql
from farelake.catalog import QUERIES
from tests.helpers import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if plain_sql.has_statement(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), name, sample_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)
