"""Per-group quantiles, outlier fences and box plot statistics for the finite values in a column.

Spark's ``percentile`` collects each group in one task. Here the values are first aggregated to counts of
distinct values, and ranks come from a running sum over those counts, which splits large groups across tasks.
Whiskers and outlier counts reuse the same counts, so their input is read once.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmill.functions.columns import ColumnOrName
from wardmill.functions.numbers import is_finite, zero_if_null
from wardmill.operators.grouping import count_by
from wardmill.operators.joins import lookup_join
from wardmill.operators.ordered import with_row_index
from wardmill.operators.running import running_max, total, with_running_aggregates
from wardmill.operators.sizing import min_task_rows
from wardmill.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
TUKEY_FACTOR = 1.5

# Sketches of this size keep the rank error within 0.04% of the group size, with 99% confidence.
_SKETCH_SIZE = 8192
_MERGE_BUCKETS = 512
_MIN_TASKS_FOR_SKETCH = 100


def value_counts(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Count the occurrences (``n``) of each finite value in each group."""
    return count_by(df.filter(is_finite(value)), [*by, value], n="*")


def quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    levels: Mapping[str, float] = QUARTILES,
    margin: float = 0.002,
) -> DataFrame:
    """Compute ``n_values`` and the named exact quantiles. Level p is interpolated at rank ``p * (n - 1)``.

    On a large table, a first pass estimates the quantiles with sketches, and a second shuffles only the values
    within ``margin`` of a level; the others are just counted. If the sketch error exceeds the margin, both passes
    are retried with a wider one. Small tables skip the sketches, since shuffling all their rows is faster.
    """
    finite_df = _filter_finite(df, value, by).select(*by, F.col(value).cast("double"))
    is_large = finite_df.count() > _MIN_TASKS_FOR_SKETCH * min_task_rows(
        df.sparkSession
    )
    while is_large and margin < 1:
        counts = _materialize_counts(
            _mask_values_far_from_quantiles(finite_df, value, by, levels, margin),
            ["_place", value],
            by,
        )
        result = materialize(_quantiles_from_counts(counts, value, by, levels))
        if result.filter(reduce(or_, map(F.isnan, levels))).isEmpty():
            return result
        margin *= 32
    return _quantiles_from_counts(
        _materialize_counts(finite_df, [value], by), value, by, levels
    )


def _mask_values_far_from_quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    levels: Mapping[str, float],
    margin: float,
) -> DataFrame:
    """Mask values outside ``margin`` of every level as NaN, and add the sort key ``_place``.

    Sorting by ``_place`` and then by value puts each masked value after the unmasked values below it.
    """
    lows = {f"_low_{name}": max(level - margin, 0.0) for name, level in levels.items()}
    highs = {
        f"_high_{name}": min(level + margin, 1.0) for name, level in levels.items()
    }
    bounds = materialize(approx_quantiles(df, value, by, lows | highs))
    value_col = F.col(value)
    is_small_group = F.col("n_values") * margin < 2
    is_within_margin = reduce(
        or_,
        (value_col.between(F.col(low), F.col(high)) for low, high in zip(lows, highs)),
    )
    previous_bound = F.greatest(
        F.lit(-math.inf),
        *(F.when(F.col(high) < value_col, F.col(high)) for high in highs),
    )
    unmasked = F.when(is_within_margin | is_small_group, value_col)
    masked_columns = {
        "_place": unmasked.otherwise(previous_bound),
        value: unmasked.otherwise(math.nan),
    }
    return lookup_join(df, bounds, by).withColumns(masked_columns)


def approx_quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    levels: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Approximate ``quantiles`` in one pass with KLL sketches. Only the sketches are shuffled.

    They are merged in two stages, so that no task receives a sketch from every scan task.
    """
    finite_df = _filter_finite(df, value, by)
    sketch = F.kll_sketch_agg_double(F.col(value).cast("double"), _SKETCH_SIZE).alias(
        "sketch"
    )
    partials = (
        finite_df.withColumn("_lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy(*by, "_lane")
        .agg(sketch)
    )
    return (
        partials.groupBy(*by)
        .agg(F.kll_merge_agg_double("sketch").alias("sketch"))
        .select(
            *by,
            F.kll_sketch_get_n_double("sketch").alias("n_values"),
            *(
                F.kll_sketch_get_quantile_double("sketch", F.lit(level)).alias(name)
                for name, level in levels.items()
            ),
        )
    )


def _filter_finite(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    return df.filter(is_finite(value)).dropna(subset=list(by))


def _materialize_counts(
    df: DataFrame, order: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Materialize row counts (``n``) by group and ``order``, plus a group subtotal with null ``order`` columns."""
    return materialize(
        df.groupingSets([[*by, *order], [*by]], *by, *order).agg(
            F.count("*").alias("n")
        )
    )


def _quantiles_from_counts(
    counts: DataFrame, value: str, by: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    # The subtotal row has a null value and sorts first, so a running max propagates the group size without a join.
    aggregates = {
        "_rank": total(F.when(F.isnotnull(value), F.col("n"))),
        "n_values": running_max("n"),
    }
    ranked = with_running_aggregates(
        counts, counts.drop(*by, "n").columns, by, aggregates
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(
            F.when((rank - F.col("_rank")).between(0, F.col("n") - 1), F.col(value))
        )

    def interpolate_quantile(level: float) -> Column:
        rank = level * (F.col("n_values") - 1)
        lower = get_value_at_rank(F.floor(rank))
        upper = get_value_at_rank(F.ceil(rank))
        return lower + (upper - lower) * (rank - F.floor(rank))

    groups = ranked.filter(F.col(value).isNotNull()).groupBy(*by, "n_values")
    return groups.agg(
        *(interpolate_quantile(level).alias(name) for name, level in levels.items())
    )


def with_fences(quartiles: DataFrame, factor: float = TUKEY_FACTOR) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence``, ``factor`` interquartile ranges beyond ``q1`` and ``q3``."""
    scaled_iqr = factor * (F.col("q3") - F.col("q1"))
    return quartiles.withColumns(
        {
            "lower_fence": F.col("q1") - scaled_iqr,
            "upper_fence": F.col("q3") + scaled_iqr,
        }
    )


def outlier_side(value: str) -> Column:
    """Return ``low`` or ``high`` on or beyond a fence, else null. Every value of a constant series is ``low``."""
    return F.when(F.col(value) <= F.col("lower_fence"), "low").when(
        F.col(value) >= F.col("upper_fence"), "high"
    )


def _with_outlier_side(
    df: DataFrame, fences: DataFrame, value: str, by: Sequence[str]
) -> DataFrame:
    joined = lookup_join(
        df.filter(is_finite(value)),
        fences.select(*by, "lower_fence", "upper_fence"),
        by,
    )
    return joined.select(*df.columns, outlier_side(value).alias("side"))


def select_outliers(
    df: DataFrame, fences: DataFrame, value: str, by: Sequence[str]
) -> DataFrame:
    """Return the rows on or beyond the given fences for their group, with their ``side``."""
    return _with_outlier_side(df, fences, value, by).filter(F.isnotnull("side"))


def iqr_outliers(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: Sequence[ColumnOrName] = (),
    factor: float = TUKEY_FACTOR,
) -> DataFrame:
    """Return the rows on or beyond the fences computed from their group's exact quartiles, with their ``side``.

    If ``order`` is given, each row also gets its ``row_index`` among all finite values of the group.
    """
    labeled = _with_outlier_side(
        df, with_fences(quantiles(df, value, by), factor), value, by
    )
    if order:
        labeled = with_row_index(materialize(labeled), order, by).select(
            *df.columns, "row_index", "side"
        )
    return labeled.filter(F.isnotnull("side"))


def _count_where(condition: Column) -> Column:
    return zero_if_null(F.sum(F.when(condition, F.col("n"))))


def outlier_counts(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    factor: float = TUKEY_FACTOR,
    exact: bool = True,
) -> DataFrame:
    """Compute ``n_values``, quartiles, fences and ``n_outliers`` (values on or beyond a fence) per group.

    With ``exact=False`` the quartiles are approximate and no values are shuffled; the count is still exact
    for the fences returned.
    """
    if exact:
        counts = _materialize_counts(_filter_finite(df, value, by), [value], by)
        fences = with_fences(
            _quantiles_from_counts(counts, value, by, QUARTILES), factor
        )
    else:
        counts = df.filter(is_finite(value)).select(*by, value, F.lit(1).alias("n"))
        # Sketches depend on merge order; materialize so that every task sees the same fences.
        fences = materialize(with_fences(approx_quantiles(df, value, by), factor))
    groups = lookup_join(counts, fences, by).groupBy(*fences.columns)
    return groups.agg(_count_where(outlier_side(value).isNotNull()).alias("n_outliers"))


def box_summary(
    df: DataFrame, value: str, by: Sequence[str], factor: float = TUKEY_FACTOR
) -> DataFrame:
    """Compute quartiles, whiskers (the most extreme values within the fences) and outlier counts per group.

    Following box plot convention, a value exactly on a fence is not an outlier.
    """
    counts = _materialize_counts(_filter_finite(df, value, by), [value], by)
    fences = with_fences(_quantiles_from_counts(counts, value, by, QUARTILES), factor)
    is_below = F.col(value) < F.col("lower_fence")
    is_above = F.col(value) > F.col("upper_fence")
    return (
        lookup_join(counts, fences, by)
        .groupBy(*by, *QUARTILES)
        .agg(
            F.min(F.when(~is_below, F.col(value))).alias("whisker_low"),
            F.max(F.when(~is_above, F.col(value))).alias("whisker_high"),
            _count_where(is_below).alias("n_below"),
            _count_where(is_above).alias("n_above"),
        )
    )
