"""Tests that queries on stored pages match a reference implementation that traverses the HTML tree."""

from functools import cache

import pytest

from tests.compare import assert_same_rows
from tests.plain_pages import ReferencePageQueries
from wardmill.queries.catalog import all_queries

PAGE_QUERIES = [name for name in all_queries() if hasattr(ReferencePageQueries, name)]
get_reference_queries = cache(ReferencePageQueries)


def assert_matches_reference(spark, data_dir, query_name):
    expected = list(getattr(get_reference_queries(data_dir), query_name)())
    assert expected
    assert_same_rows(all_queries()[query_name](spark, data_dir), expected)


@pytest.mark.parametrize("name", PAGE_QUERIES)
def test_matches_reference_on_sample_pages(spark, medium_dir, name):
    assert_matches_reference(spark, medium_dir, name)


@pytest.mark.parametrize("name", PAGE_QUERIES)
def test_matches_reference_on_malformed_pages_with_skew_handling(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_reference(spark, awkward_dir, name)
