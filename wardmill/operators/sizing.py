"""Size estimates and key samples that operators use to choose a partitioning.

Sampling only affects how rows are assigned to tasks. Results are the same for any sample.
"""

import json
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wardmill.functions.columns import ColumnOrName, as_column

# Session setting: a key with fewer rows than this is never worth splitting across several tasks.
MIN_ROWS_SETTING = "spark.wardmill.minRowsPerTask"
DEFAULT_MIN_ROWS = 100_000

MAX_TASKS = 25_000
SAMPLES_PER_TASK = 40

_SCAN_SPLIT_BYTES = 128 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from file sizes and does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return estimated_bytes(df) <= int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def min_task_rows(spark: SparkSession) -> int:
    """Return the session's minimum rows per task (``MIN_ROWS_SETTING``)."""
    return int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame, bytes_per_task: int = 128 << 10) -> DataFrame:
    """Repartition a scan of a few small files before expensive per-row work. Larger scans are not shuffled."""
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    n_partitions = min(n_cores, size_bytes // bytes_per_task)
    has_idle_cores = (
        size_bytes < n_cores * _SCAN_SPLIT_BYTES and len(df.inputFiles()) < n_partitions
    )
    return df.repartition(n_partitions) if n_partitions > 1 and has_idle_cores else df


def key_fields(keys: Sequence[ColumnOrName]) -> list[Column]:
    """Alias the key columns to the positional names that a ``KeySample`` uses."""
    return [as_column(key).alias(f"k{position}") for position, key in enumerate(keys)]


@dataclass(frozen=True)
class KeySample:
    """A random sample of keys, in which ``per_task`` keys represent one task's target row count."""

    keys: list[tuple]
    schema: StructType
    per_task: int


def sample_keys(
    df: DataFrame, keys: Sequence[ColumnOrName], max_task_rows: float = math.inf
) -> KeySample:
    """Sample ``SAMPLES_PER_TASK`` keys for each task that ``df`` needs, as Spark does before a sort.

    A task's target size is one shuffle partition's share of the rows, or ``max_task_rows`` if that is less.
    The task count is capped at ``MAX_TASKS``, which bounds the sample regardless of table size. Rows are
    always counted, since compressed size is not a reliable indicator of row count.
    """
    spark = df.sparkSession
    projected = df.select(*key_fields(keys))
    n_rows = df.count()
    task_rows = max(
        min_task_rows(spark),
        min(n_rows / shuffle_partitions(spark), max_task_rows),
        n_rows / MAX_TASKS,
    )
    if n_rows <= task_rows:
        return KeySample([], projected.schema, SAMPLES_PER_TASK)
    fraction = min(1.0, SAMPLES_PER_TASK / task_rows)
    sampled_keys = [tuple(row) for row in projected.sample(fraction, seed=0).collect()]
    return KeySample(sampled_keys, projected.schema, round(fraction * task_rows))


def literal_rows(rows: Sequence[tuple], schema: StructType) -> Column:
    """Build a literal array of structs. Encoding it as JSON keeps it to one plan node regardless of length."""

    def serialize_value(value, field: StructField) -> str:
        return str(
            value.astimezone() if isinstance(field.dataType, TimestampType) else value
        )

    records = [
        {
            field.name: serialize_value(value, field)
            for field, value in zip(schema, row)
            if value is not None
        }
        for row in rows
    ]
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in schema]
    )
    target_schema = StructType(
        [StructField(field.name, field.dataType) for field in schema]
    )
    return F.from_json(F.lit(json.dumps(records)), ArrayType(string_schema)).cast(
        ArrayType(target_schema)
    )
