"""File utilities: list files as a DataFrame, and read or write values encoded in file names."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmill.sources import storage
from wardmill.sources.csv import COMMA_DIALECT, Dialect

_RENAME_THREADS = 16


def list_files(spark: SparkSession, prefix: str, pattern: str = "*") -> DataFrame:
    """Return the ``path`` and ``length`` of files under ``prefix`` that match ``pattern``, without reading them.

    As in any Spark scan, empty files and names starting with ``_`` or ``.`` are skipped.
    """
    storage.require_sources(spark, prefix)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(prefix).select("path", "length")


def parent_folder(path: Column) -> Column:
    """Extract the parent folder name from a file path."""
    return F.split_part(path, F.lit("/"), F.lit(-2))


def with_path_token(df: DataFrame, output_col: str, sep: str, index: int) -> DataFrame:
    """Split each row's base file name on ``sep`` and add the token at zero-based ``index`` as ``output_col``."""
    return df.withColumn(
        output_col,
        F.split_part(F.col("_metadata.file_name"), F.lit(sep), F.lit(index + 1)),
    )


def write_named_csv(
    df: DataFrame, folder: str, stem: str, dialect: Dialect = COMMA_DIALECT
) -> None:
    """Write rows to files named ``<stem value>_<number>.csv`` under a new folder.

    The ``stem`` column must hold path-safe values and is omitted from the file contents. A skewed value is
    split across several tasks and files. Spark generates its own file names, so files are renamed after the write.
    """
    spark = df.sparkSession
    df.hint("rebalance", stem).write.partitionBy(stem).options(
        **dialect.write_options()
    ).csv(folder)

    def rename_part_file(index: int, path: str) -> None:
        parent = path.rpartition("/")[0]
        storage.rename(spark, path, f"{parent}/{parent.rpartition('=')[2]}_{index}.csv")

    part_files = storage.glob(spark, f"{folder}/{stem}=*/*.csv")
    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(pool.map(rename_part_file, range(len(part_files)), part_files))
