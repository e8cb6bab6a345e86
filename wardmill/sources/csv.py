"""Lossless readers and writers for CSV files with a header.

Quoting follows RFC 4180: embedded quotes are doubled and backslashes are literal. An empty field
is null, a quoted empty field is the empty string, and timestamps keep microsecond precision.
"""

import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardmill.sources.storage import (
    MissingSourceError,
    safe_overwrite_writer,
    require_sources,
)

# Setting nullValue to a sentinel that never occurs in the data stops Spark from reading "" as null.
_NULL_SENTINEL = uuid.uuid4().hex

# Multiline CSV files are not splittable, so cap each output file at a size suitable for one task.
ROWS_PER_FILE = 2_000_000

_PARALLEL_WRITES = 8

# On numeric tables, higher compression levels are slower and barely reduce file size.
_GZIP = {"compression": "gzip", "zlib.compress.level": "FIVE"}


@dataclass(frozen=True)
class Dialect:
    """CSV format options.

    ``line_breaks`` allows multiline string fields. Disable it for sources known to have none so that
    Spark can split a large file across tasks, as it always does for schemas without string columns.

    ``compress`` writes ``.csv.gz`` files, which are not splittable. Readers infer the codec from the extension.
    """

    sep: str = ","
    encoding: str = "UTF-8"
    line_breaks: bool = True
    compress: bool = False

    def read_options(self, has_string_cols: bool = True) -> dict:
        return {
            **self._options(),
            "multiLine": self.line_breaks and has_string_cols,
            "nullValue": _NULL_SENTINEL,
        }

    def write_options(self) -> dict:
        return {
            **self._options(),
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
            "maxRecordsPerFile": ROWS_PER_FILE,
            **(_GZIP if self.compress else {}),
        }

    def _options(self) -> dict:
        return {
            "header": True,
            "sep": self.sep,
            "encoding": self.encoding,
            "escape": '"',
        }


COMMA_DIALECT = Dialect()
SEMICOLON_DIALECT = Dialect(sep=";")
GZIP_DIALECT = Dialect(compress=True)


def read_csv_typed(
    spark: SparkSession,
    uri: str,
    schema: StructType | str,
    dialect: Dialect = COMMA_DIALECT,
    pattern: str | None = None,
) -> DataFrame:
    """Read CSV with an explicit schema, applied by position. Fields that fail to parse become null.

    If ``pattern`` is set, recursively read the files under ``uri`` whose names match that glob.
    """
    require_sources(spark, uri)
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    has_string_cols = any(
        isinstance(field.dataType, StringType) for field in read_schema
    )
    reader = spark.read.schema(read_schema).options(
        **dialect.read_options(has_string_cols)
    )
    return reader.csv(
        uri, pathGlobFilter=pattern, recursiveFileLookup=pattern is not None
    )


def read_csv_named(
    spark: SparkSession,
    uri: str,
    column_names: Sequence[str] | None = None,
    dialect: Dialect = COMMA_DIALECT,
) -> DataFrame:
    """Read all columns as strings, named by position from ``column_names`` if given, otherwise from the header."""
    if column_names:
        schema = StructType([StructField(name, StringType()) for name in column_names])
        return read_csv_typed(spark, uri, schema, dialect)
    require_sources(spark, uri)
    return spark.read.options(**dialect.read_options()).csv(uri)


def read_csv_by_header(
    spark: SparkSession,
    uri: str,
    schema: str,
    dialect: Dialect = COMMA_DIALECT,
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read only the columns in ``schema``, matching by name regardless of header case and order.

    All files must have the same header. A missing column raises ``MissingSourceError`` unless it is in ``defaults``.
    """
    target_schema, defaults = StructType.fromDDL(schema), defaults or {}
    header = [
        name.strip().lower()
        for name in read_csv_named(spark, uri, dialect=dialect).columns
    ]
    if missing_cols := [
        name for name in target_schema.names if name not in (*header, *defaults)
    ]:
        raise MissingSourceError(f"Missing columns in {uri}: {', '.join(missing_cols)}")
    source_fields = [
        (
            target_schema[name]
            if name in target_schema.names
            else StructField(name, StringType())
        )
        for name in header
    ]
    default_cols = {
        name: F.lit(value).cast(target_schema[name].dataType)
        for name, value in defaults.items()
        if name not in header
    }
    return (
        read_csv_typed(spark, uri, StructType(source_fields), dialect)
        .withColumns(default_cols)
        .select(*target_schema.names)
    )


def read_csv_inferred(
    spark: SparkSession, uri: str, dialect: Dialect = COMMA_DIALECT
) -> DataFrame:
    """Read CSV with the schema inferred from all rows, which requires an extra pass over the files."""
    require_sources(spark, uri)
    return spark.read.options(**dialect.read_options(), inferSchema=True).csv(uri)


def write_csv(df: DataFrame, uri: str, dialect: Dialect = COMMA_DIALECT) -> DataFrame:
    """Overwrite the CSV directory ``uri`` and return a DataFrame that reads the written files."""
    safe_overwrite_writer(df, uri).options(**dialect.write_options()).csv(uri)
    return read_csv_typed(df.sparkSession, uri, df.schema, dialect)


def write_csv_concurrently(
    tables_by_uri: Mapping[str, DataFrame], dialect: Dialect = COMMA_DIALECT
) -> list[DataFrame]:
    """Write several CSV directories concurrently so that a small table does not leave the cluster idle."""
    with ThreadPoolExecutor(_PARALLEL_WRITES) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(df.sparkSession)(write_csv), df, uri, dialect
            )
            for uri, df in tables_by_uri.items()
        ]
        return [future.result() for future in futures]


def copy_tables(
    spark: SparkSession,
    source_template: str,
    target_template: str,
    table_names: Sequence[str],
    dialect: Dialect = COMMA_DIALECT,
) -> dict[str, DataFrame]:
    """Copy the named CSV tables with all columns as strings and return a DataFrame for each copy.

    Both templates take a ``{name}`` placeholder. Nothing is written unless every source exists.
    """
    source_uris = {name: source_template.format(name=name) for name in table_names}
    target_uris = {name: target_template.format(name=name) for name in table_names}
    if len({*source_uris.values(), *target_uris.values()}) < 2 * len(source_uris):
        raise ValueError("Every source and every copy needs a path of its own.")
    require_sources(spark, *source_uris.values())
    tables_by_uri = {
        target_uris[name]: read_csv_named(spark, source_uris[name], dialect=dialect)
        for name in source_uris
    }
    return dict(zip(source_uris, write_csv_concurrently(tables_by_uri, dialect)))
