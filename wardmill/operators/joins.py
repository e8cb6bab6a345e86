"""Skew-tolerant equi-joins. Null keys never match.

Spark's adaptive execution splits a skewed partition only when both inputs come straight from a shuffle,
and never for a full outer join. These joins do not depend on it: one side is broadcast if it passes a
size check, and otherwise hot keys are detected from a sample and salted across several tasks.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardmill.operators.sizing import fits_broadcast, literal_rows, sample_keys
from wardmill.sources.workspace import materialize

# Salt buckets are hash-partitioned, so they must be small enough for a few to share one partition.
_SALT_BUCKETS_PER_TASK = 4


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join to a table that has only a few rows per key, such as aggregates of the facts.

    A lookup that is not known to be small is materialized first to measure its size. This avoids shuffling
    the facts if it turns out small enough to broadcast. Otherwise the rows of a hot key are salted with a hash
    of all their simple-typed columns, or only of ``spread_by``, which lets Spark prune the others.
    """
    if not fits_broadcast(lookup):
        lookup = materialize(lookup)
    return _join_skewed_left(facts, lookup, on, how, spread_by)


def lookup_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    fact_key: str,
    dimension_key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Left join the facts to the dimension's deduplicated ``columns``. Unmatched keys get nulls."""
    lookup = dimension.select(F.col(dimension_key).alias(fact_key), *columns).distinct()
    return lookup_join(facts, lookup, [fact_key], "left")


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the left rows whose join key has at least one match on the right."""
    return _join_skewed_left(left, right.select(*on).distinct(), on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the left rows whose join key has no match on the right."""
    return _join_skewed_left(left, right.select(*on).distinct(), on, "left_anti")


def merge_left(
    left: DataFrame, right: DataFrame, on: Sequence[str], suffix: str = "_right"
) -> DataFrame:
    """Left join in which duplicate keys multiply rows. Conflicting right column names get ``suffix``."""
    renames = {
        name: name + suffix
        for name in right.columns
        if name in left.columns and name not in on
    }
    return skew_join(left, right.withColumnsRenamed(renames), on, "left")


def merge_outer(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Full outer join with coalesced key columns."""
    return skew_join(left, right, on, "full")


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Inner, left, right or full join where either side may have hot keys. Large sides are sampled first."""
    if how in ("inner", "left") and fits_broadcast(right):
        return left.join(F.broadcast(right), list(on), how)
    return _salted_join(
        left, right, on, how, _find_hot_keys(left, on), _find_hot_keys(right, on)
    )


def _join_skewed_left(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(on), how)
    return _salted_join(left, right, on, how, _find_hot_keys(left, on), {}, spread_by)


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> dict[tuple, int]:
    """Return the salt bucket count for each key with more rows than a shuffle partition should hold."""
    sample = sample_keys(df, on)
    tasks_by_key = {
        key: count / sample.per_task for key, count in Counter(sample.keys).items()
    }
    return {
        key: math.ceil(n_tasks * _SALT_BUCKETS_PER_TASK)
        for key, n_tasks in tasks_by_key.items()
        if n_tasks > 1
    }


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    left_hot_keys: dict[tuple, int],
    right_hot_keys: dict[tuple, int],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join by splitting each hot key into salt buckets and replicating the other side's rows to every bucket."""
    if not left_hot_keys and not right_hot_keys:
        return left.join(right, list(on), how)

    rows = [
        (*key, left_hot_keys.get(key, 1), right_hot_keys.get(key, 1))
        for key in left_hot_keys | right_hot_keys
    ]
    schema = (
        StructType(left.select(*on).schema.fields)
        .add("_n_left", "integer")
        .add("_n_right", "integer")
    )
    # Safe to broadcast: a hot key fills at least one task, so each side has at most sizing.MAX_TASKS of them.
    bucket_counts = F.broadcast(
        left.sparkSession.range(1).select(F.inline(literal_rows(rows, schema)))
    )

    def add_salt(
        df: DataFrame, side: str, other_side: str, hash_columns: Sequence[str] = ()
    ) -> DataFrame:
        # The input partition ID is stable across task retries, and can differ even between duplicate rows.
        partition_id = F.spark_partition_id()
        has_null_key = F.array_contains(F.array(*map(F.isnull, on)), True)
        simple_columns = [
            name
            for name, dtype in df.dtypes
            if "<" not in dtype and dtype not in ("binary", "variant")
        ]
        row_hash = F.hash(F.lit(0), *(hash_columns or simple_columns)).cast("bigint")
        salt = F.pmod(partition_id + row_hash, F.coalesce(f"_n_{side}", F.lit(1)))
        n_replicas = F.coalesce(f"_n_{other_side}", F.lit(1))
        return df.join(bucket_counts, list(on), "left").select(
            *df.columns,
            F.when(has_null_key, partition_id)
            .otherwise(salt)
            .cast("int")
            .alias(f"_slice_{side}"),
            (n_replicas > 1).alias(f"_copied_{side}"),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(
                f"_slice_{other_side}"
            ),
        )

    join_keys = [*on, "_slice_left", "_slice_right"]
    joined = add_salt(left, "left", "right", spread_by).join(
        add_salt(right, "right", "left"), join_keys, how
    )
    if how in ("left", "right", "full"):
        # A replicated row always matches in some bucket, so drop its unmatched replicas.
        is_matched = (
            F.col("_copied_left").isNotNull() & F.col("_copied_right").isNotNull()
        )
        joined = joined.filter(
            is_matched | ~F.coalesce("_copied_left", "_copied_right")
        )
    return joined.drop("_slice_left", "_slice_right", "_copied_left", "_copied_right")
