"""Running aggregates over series of any length.

A window sends each series to one task. Here a long series is cut into consecutive ranges of its sort
key, and the window runs inside each range. What a range must know of the ranges before it is a single
row, found by a combining aggregate and joined back. The data is still shuffled only once, and a row's
range depends on its values alone, so retried tasks agree with the ones they replace.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardmill.functions.columns import ColumnOrName, as_column
from wardmill.functions.numbers import zero_if_null
from wardmill.operators.sizing import KeySample, key_fields, literal_rows, sample_keys

TARGET_RANGE_ROWS = 5_000_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed piece by piece.

    ``over_rows(value)`` is its window form, ``over_group(value, sort_key)`` its form for unordered rows,
    and ``merge(earlier, later)`` combines two pieces, either of which may be null.
    """

    value: Column
    over_rows: Callable[[Column], Column]
    over_group: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> RunningAggregate:
    """The sum, 0 when there is nothing to add."""
    return RunningAggregate(
        as_column(value),
        over_rows=F.sum,
        over_group=lambda values, _: F.sum(values),
        merge=lambda earlier, later: zero_if_null(earlier) + zero_if_null(later),
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """The greatest non-null value."""
    return RunningAggregate(
        as_column(value),
        over_rows=F.max,
        over_group=lambda values, _: F.max(values),
        merge=F.greatest,
    )


def running_last(value: ColumnOrName) -> RunningAggregate:
    """The last non-null value."""
    return RunningAggregate(
        as_column(value),
        over_rows=lambda values: F.last(values, ignorenulls=True),
        over_group=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        merge=lambda earlier, later: F.coalesce(later, earlier),
    )


def with_running_aggregates(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add each named aggregate over the rows strictly before the current one in its series.

    ``order`` is ascending with nulls first, and should end in a unique column: rows that are equal in
    all of it cannot be split. ``df`` is read several times, so pass a scan or ``materialize``
    it. Without ``by``, the result's partitions hold the rows in order.
    """
    sample = sample_keys(df, [*by, *order], TARGET_RANGE_ROWS)
    cuts = _compute_range_boundaries(sample, len(by))
    if not cuts:
        local = _aggregate_within_groups(df, order, by or [F.lit(0)], aggregates)
        return local.withColumns(
            {
                name: agg.merge(F.lit(None), local[name])
                for name, agg in aggregates.items()
            }
        )

    ranged = with_range_id(df, [*by, *order], cuts, sample.schema).drop("_key")
    local = _aggregate_within_groups(
        ranged.repartitionById(len(cuts) + 1, "_range"),
        order,
        [*by, "_range"],
        aggregates,
    )
    carried = _aggregate_before_boundaries(
        df, order, by, aggregates, cuts, sample.schema
    )
    continues = [F.col("_range") == F.col("_next_range"), _in_series(by, F.col("_cut"))]
    # One row per cut, and there are at most sizing.MAX_TASKS cuts.
    joined = local.join(F.broadcast(carried), continues, "left")
    merged = {
        name: agg.merge(F.col("_carried")[name], F.col(name))
        for name, agg in aggregates.items()
    }
    return joined.withColumns(merged).drop("_range", *carried.columns)


def _aggregate_within_groups(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    groups: Sequence[ColumnOrName],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    before = (
        Window.partitionBy(*groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: agg.over_rows(agg.value).over(before)
            for name, agg in aggregates.items()
        }
    )


def _compute_range_boundaries(sample: KeySample, series_width: int) -> list[tuple]:
    """Ascending keys that cut the table into equal ranges; none if no series is long enough to need it."""
    series_sizes = Counter(key[:series_width] for key in sample.keys)
    if max(series_sizes.values(), default=0) <= sample.per_task:
        return []
    ordered = sorted(
        sample.keys, key=lambda key: [(field is not None, field) for field in key]
    )
    return list(dict.fromkeys(ordered[sample.per_task :: sample.per_task]))


def with_range_id(
    df: DataFrame, keys: Sequence[ColumnOrName], cuts: list[tuple], schema: StructType
) -> DataFrame:
    """Add ``_key`` and ``_range``, the number of cuts at or below the key.

    This is a binary search with one projection per step, which stays inside generated code.
    """
    df = df.withColumns({"_key": F.struct(*key_fields(keys)), "_range": F.lit(0)})
    for level in reversed(range(len(cuts).bit_length())):
        midpoints = literal_rows(cuts[2**level - 1 :: 2 ** (level + 1)], schema)
        upper_half = F.get(midpoints, F.col("_range")) <= F.col("_key")
        df = df.withColumn(
            "_range", 2 * F.col("_range") + F.when(upper_half, 1).otherwise(0)
        )
    return df


def _in_series(by: Sequence[str], cut: Column) -> Column:
    """Whether a row belongs to the series that ``cut`` passes through."""
    same = F.lit(True)
    for position, name in enumerate(by):
        same &= F.col(name).eqNullSafe(cut[f"k{position}"])
    return same


def _aggregate_before_boundaries(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    cuts: list[tuple],
    schema: StructType,
) -> DataFrame:
    """For each cut, the aggregates of everything that its series holds before it."""
    closing_cut = F.get(literal_rows(cuts, schema), F.col("_range"))
    contributes = F.lit(False)
    for agg in aggregates.values():
        contributes |= agg.value.isNotNull()

    crossing = _in_series(by, closing_cut)
    rows = with_range_id(df.filter(contributes), [*by, *order], cuts, schema).select(
        "_range",
        "_key",
        *(F.when(crossing, agg.value).alias(name) for name, agg in aggregates.items()),
    )
    every_range = df.sparkSession.range(0, len(cuts), 1, 1).select(
        F.col("id").cast("int").alias("_range")
    )
    tails = (
        rows.unionByName(every_range, allowMissingColumns=True)
        .groupBy("_range")
        .agg(
            *(
                agg.over_group(F.col(name), F.col("_key")).alias(name)
                for name, agg in aggregates.items()
            )
        )
        .withColumn("_cut", closing_cut)
    )
    series = [
        F.col("_cut").isNull(),
        *(F.col("_cut")[f"k{position}"] for position in range(len(by))),
    ]
    so_far = (
        Window.partitionBy(*series)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carried = [
        agg.over_rows(F.col(name)).over(so_far).alias(name)
        for name, agg in aggregates.items()
    ]
    return tails.select(
        (F.col("_range") + 1).alias("_next_range"),
        "_cut",
        F.struct(*carried).alias("_carried"),
    )
