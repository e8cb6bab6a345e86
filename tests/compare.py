"""Helpers for comparing results regardless of row order, with a tolerance for floats only."""

import math
import os
from importlib import import_module
from importlib.util import find_spec

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from wardmill.sources.tables import SCHEMAS


def get_reference_sql(query) -> str | None:
    """Return the DuckDB reference SQL from the query's companion ``_sql`` module, or None if there is none."""
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return connection.sql(statement).to_arrow_table()


def _sort_key(value):
    if isinstance(value, float):
        return (1, math.isnan(value), 0 if math.isnan(value) else float(f"{value:.6g}"))
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (0,) if value is None else (1, False, value)


def _same(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_same, actual, expected))
    return actual == expected


def collect_rows(table) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _same(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir: str, statement: str) -> None:
    """Assert that ``df`` and the DuckDB result have the same column names, column types and rows."""

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [
            (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
            for f in table.schema
        ]

    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} != {get_column_types(expected)}"
    assert_same_rows(actual, expected)


def largest_partition_share(df) -> float:
    """Return the fraction of rows in the largest output partition of the final stage."""
    partition_sizes = [
        row["count"]
        for row in df.checkpoint().groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
