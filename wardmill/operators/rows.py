"""Projection, filtering, null filling and union helpers.

The exclusion filters keep rows with null values, which a plain SQL negation would silently drop.
"""

from collections.abc import Callable, Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmill.functions.columns import ColumnOrName, as_column
from wardmill.functions.text import word_count
from wardmill.sources.workspace import materialize


def project(df: DataFrame, *kept: ColumnOrName, **aliased: ColumnOrName) -> DataFrame:
    """Select ``kept`` unchanged, followed by each keyword argument's column or expression aliased to its name."""
    return df.select(
        *kept, *(as_column(column).alias(name) for name, column in aliased.items())
    )


def filter_equal(df: DataFrame, **values) -> DataFrame:
    """Keep the rows in which every named column equals the given value."""
    return filter_facets(df, {name: [value] for name, value in values.items()})


def filter_facets(df: DataFrame, facets: Mapping[str, Collection | None]) -> DataFrame:
    """Keep the rows in which every facet column has one of its allowed values.

    None leaves a column unfiltered; an empty list matches no rows.
    """
    for name, allowed_values in facets.items():
        if allowed_values is not None:
            df = df.filter(F.col(name).isin(list(allowed_values)))
    return df


def not_starts_with(column: ColumnOrName, prefix: str) -> Column:
    return F.isnull(column) | ~as_column(column).startswith(prefix)


def not_in(column: ColumnOrName, values: Collection) -> Column:
    return F.isnull(column) | ~as_column(column).isin(list(values))


def exclude_keys(df: DataFrame, column: str, blocklist: Collection) -> DataFrame:
    """Drop the rows whose value is in ``blocklist``. If the blocklist is a DataFrame, use ``joins.anti_join``."""
    return df.filter(not_in(column, blocklist))


def filter_max_words(df: DataFrame, column: str, max_words: int) -> DataFrame:
    """Drop the rows whose text has more than ``max_words`` words."""
    return df.filter(F.coalesce(word_count(column), F.lit(0)) <= max_words)


def fill_nulls_from(df: DataFrame, fallbacks: Mapping[str, ColumnOrName]) -> DataFrame:
    """Fill nulls in each named column from its fallback column or expression."""
    return df.withColumns(
        {name: F.coalesce(name, fallback) for name, fallback in fallbacks.items()}
    )


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def keep_first_keys(
    df: DataFrame, key: str, n: int, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows of ``transform(df)`` for its ``n`` smallest qualifying keys.

    ``transform`` must process each key independently, preserve the key column and add ``qualifies``; a key
    qualifies if any of its rows does. It may be as expensive as a join, so it first runs on only the smallest
    keys. The key range is widened, eventually to the whole table, only if too few of those qualify.
    """

    def collect_smallest_keys(source_df: DataFrame, count: int) -> list:
        keys = source_df.select(key).filter(F.isnotnull(key)).distinct()
        return [row[0] for row in keys.orderBy(key).limit(count).collect()]

    candidates = collect_smallest_keys(df, 32 * n)
    key_filters = [
        F.col(key) <= candidates[count - 1]
        for count in (2 * n, 32 * n)
        if 0 < count <= len(candidates)
    ]
    for key_filter in (*key_filters, F.lit(True)):
        transformed = materialize(transform(df.filter(key_filter)))
        selected_keys = collect_smallest_keys(transformed.filter("qualifies"), n)
        if len(selected_keys) == n:
            break
    return filter_facets(transformed, {key: selected_keys}).drop("qualifies")
