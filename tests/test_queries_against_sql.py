"""Tests that every query with reference SQL matches the DuckDB result."""

import pytest

from tests.compare import assert_matches_sql, get_reference_sql
from wardmill.queries.catalog import all_queries

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if get_reference_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), small_dir, get_reference_sql(query))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_skew_handling(
    spark, awkward_dir, as_if_large, query
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, get_reference_sql(query))
