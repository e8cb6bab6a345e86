"""Tests for row filters, grouped aggregations, statistics and feature preparation against hand-computed results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from wardmill.operators import features, rows
from wardmill.operators.distributions import density, histogram
from wardmill.operators.grouping import count_by, latest_by, sum_by
from wardmill.operators.quantiles import (
    approx_quantiles,
    box_summary,
    iqr_outliers,
    quantiles,
)


@pytest.fixture
def table(spark):
    return lambda **columns: spark.createDataFrame(pa.table(columns))


def test_exclusion_filters_preserve_nulls(table):
    codes_df = table(code=["90Z", "01C", None])
    assert_same_rows(
        codes_df.filter(rows.not_starts_with("code", "90")), [("01C",), (None,)]
    )
    assert_same_rows(rows.exclude_keys(codes_df, "code", ["90Z"]), [("01C",), (None,)])
    assert rows.exclude_keys(codes_df, "code", []).count() == 3


def test_empty_facet_matches_no_rows_and_none_matches_all(table):
    codes_df = table(code=["a", None])
    assert [
        rows.filter_facets(codes_df, {"code": selection}).count()
        for selection in ([], None, ["a"])
    ] == [0, 2, 1]


def test_word_limit_is_inclusive(table):
    texts_df = table(n=[300, 301, 0], text=["w " * 300, "w " * 301, None])
    assert_same_rows(
        rows.filter_max_words(texts_df, "text", 300).select("n"), [(300,), (0,)]
    )


@pytest.mark.parametrize("first", [1, 20, 90, 99])
def test_keep_first_keys_searches_beyond_initial_candidates(spark, first):
    def flag_qualifying_rows(df):
        return df.withColumn("qualifies", F.col("id") >= 100 + first)

    result = rows.keep_first_keys(
        spark.range(200).withColumn("key", F.col("id") % 100),
        "key",
        2,
        flag_qualifying_rows,
    )
    assert_same_rows(
        result,
        [(key + offset, key) for key in range(first, 100)[:2] for offset in (0, 100)],
    )


def test_grouping_operators_handle_null_keys_and_values(table):
    df = table(key=["a", "a", "b", None], v=[1, None, None, 5], version=[1, 2, 1, 1])
    assert_same_rows(sum_by(df, ["key"], v="v"), [("a", 1), ("b", 0)])
    assert_same_rows(
        count_by(df, ["key"], filled="v", all="*"), [("a", 1, 2), ("b", 0, 1)]
    )
    assert_same_rows(
        latest_by(df, ["key"], "version"),
        [("a", None, 2), ("b", None, 1), (None, 5, 1)],
    )


def test_quantiles_of_distinct_values_match_numpy(table, as_if_large):
    rng = np.random.default_rng(4)
    groups = {
        "hot": rng.standard_cauchy(3001),
        "pair": np.array([1.0, 2.0]),
        "one": np.array([-0.0]),
    }
    df = table(
        key=[key for key in groups for _ in groups[key]],
        v=np.concatenate(list(groups.values())),
    )
    levels = {"least": 0.0, "q1": 0.25, "odd": 0.9137, "greatest": 1.0}
    expected = [
        (key, len(v), *np.quantile(v, list(levels.values())))
        for key, v in groups.items()
    ]
    assert_same_rows(quantiles(df, "v", ["key"], levels), expected)


def test_quantiles_are_exact_despite_inaccurate_approximation(
    table, as_if_large, monkeypatch
):
    def biased_approx_quantiles(input_df, value_col, *args):
        return approx_quantiles(
            input_df.withColumn(value_col, input_df[value_col] + 100), value_col, *args
        )

    monkeypatch.setattr(
        "wardmill.operators.quantiles.approx_quantiles", biased_approx_quantiles
    )
    df = table(key=["a"] * 5000, v=np.arange(5000) // 2)
    assert_same_rows(
        quantiles(df, "v", ["key"]), [("a", 5000, 624.75, 1249.5, 1874.25)]
    )


def test_value_on_iqr_fence_is_outlier_but_within_whiskers(table):
    df = table(key=["edge"] * 5 + ["flat"] * 2, v=[1.0, 2.0, 3.0, 4.0, 7.0, 5.0, 5.0])
    assert_same_rows(
        iqr_outliers(df, "v", ["key"]),
        [("edge", 7.0, "high"), *[("flat", 5.0, "low")] * 2],
    )
    expected = [
        ("edge", 2.0, 3.0, 4.0, 1.0, 7.0, 0, 0),
        ("flat", 5.0, 5.0, 5.0, 5.0, 5.0, 0, 0),
    ]
    assert_same_rows(box_summary(df, "v", ["key"]), expected)


def test_constant_groups_have_one_bin_and_no_density(table):
    df = table(key=["wide"] * 3 + ["flat"] * 2, v=[0.0, 5.0, 10.0, 0.1, 0.1])
    expected = [
        ("wide", 0, 0.0, 5.0, 1),
        ("wide", 1, 5.0, 10.0, 2),
        ("flat", 0, 0.1, 0.1, 2),
    ]
    assert_same_rows(histogram(df, "v", ["key"], bins=2), expected)
    assert_same_rows(
        density(df, "v", ["key"], points=2).select("key", "x"),
        [("wide", 0.0), ("wide", 10.0)],
    )


def test_standardize_uses_sample_standard_deviation(table):
    values = np.array([1.0, 2.0, 3.0, 6.0])
    scaled_df = features.standardize(
        table(v=values, flat=[0.1] * 4), {"v": "v", "flat": "flat"}
    )
    assert_same_rows(scaled_df, [(z, 0.0) for z in (values - 3) / values.std(ddof=1)])


def test_categories_are_indexed_by_descending_frequency(table):
    index_df, n_categories = features.build_category_index(
        table(name=["b", "a", "c", "c", None]), "name"
    )
    assert_same_rows(index_df, [("c", 0), ("a", 1), ("b", 2)])
    assert n_categories == 3
