"""Grouped aggregations. All use partial aggregation before the shuffle, so hot keys add no extra cost.

``sum_by``, ``count_by`` and ``count_distinct_by`` follow spreadsheet conventions: rows with a null
grouping key are dropped, and a sum with no non-null values is 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wardmill.functions.columns import ColumnOrName
from wardmill.functions.numbers import zero_if_null


def _group_by_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    return df.groupBy(*keys)


def sum_by(df: DataFrame, keys: Sequence[str], **measures: ColumnOrName) -> DataFrame:
    """Sum each measure per group, using its keyword as the output column name."""
    return _group_by_keys(df, keys).agg(
        *(zero_if_null(F.sum(value)).alias(name) for name, value in measures.items())
    )


def count_by(df: DataFrame, keys: Sequence[str], **columns: ColumnOrName) -> DataFrame:
    """Count the non-null values of each column per group; ``"*"`` counts rows."""
    return _group_by_keys(df, keys).agg(
        *(F.count(value).alias(name) for name, value in columns.items())
    )


def count_distinct_by(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], output_col: str
) -> DataFrame:
    """Compute the exact distinct count of ``columns`` tuples per group, shuffling on both group and tuple."""
    return _group_by_keys(df, keys).agg(F.count_distinct(*columns).alias(output_col))


def latest_by(df: DataFrame, keys: Sequence[str], version: ColumnOrName) -> DataFrame:
    """Return the full row with the highest ``version`` for each key, preserving null values."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(*(F.max_by(name, version).alias(name) for name in value_cols))
        .select(*df.columns)
    )


def distinct_values(df: DataFrame, **facets: ColumnOrName) -> DataFrame:
    """Count each non-null value of same-typed columns in one pass, returning ``facet``, ``facet_value`` and ``n``."""
    facets_df = df.select(*facets.values()).toDF(*facets)
    return count_by(
        facets_df.unpivot([], list(facets), "facet", "facet_value"),
        ["facet", "facet_value"],
        n="*",
    )


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, row count, non-null count and distinct count."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(name).alias("n_filled"),
            F.count_distinct(name).alias("n_distinct"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def hierarchy_counts(
    df: DataFrame, levels: Sequence[ColumnOrName], sep: str = "/"
) -> DataFrame:
    """Return ``path``, ``depth`` and row count ``n`` for every prefix of ``levels``, as input for a sunburst chart.

    Rows are counted once, by full path; the prefixes are rolled up from those counts.
    """
    level_cols = [f"level_{depth}" for depth in range(len(levels))]
    leaf_counts = count_by(df.select(*levels).toDF(*level_cols), level_cols, n="*")
    prefixes = [
        F.struct(
            F.concat_ws(sep, *level_cols[:depth]).alias("path"),
            F.lit(depth).alias("depth"),
        )
        for depth in range(1, len(level_cols) + 1)
    ]
    return sum_by(
        leaf_counts.select(F.inline(F.array(*prefixes)), "n"), ["path", "depth"], n="n"
    )
