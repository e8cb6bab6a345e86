"""Predefined queries over a directory of Parquet tables: ``query(spark, data_dir) -> DataFrame``.

Queries for file-based jobs stage the tables as input files in the shared work directory, run the job
and return its output. The ``*_sql`` modules define the equivalent queries in plain DuckDB SQL.
"""
