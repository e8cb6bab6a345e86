"""Per-group series on a shared calendar axis, for line and stacked-area charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmill.operators.grouping import sum_by
from wardmill.operators.running import total, with_running_aggregates
from wardmill.sources.workspace import materialize


def series_by_group(
    df: DataFrame, group: str, axis: str, value: str, points: DataFrame
) -> DataFrame:
    """Return one row per group with its ``series``: structs of ``axis`` and the sum of ``value``, in axis order.

    Any ``axis`` value in ``points`` that is missing from a group is filled with 0. The axis should be days
    or months, so that series length is bounded by the date range rather than the data volume.
    """
    shared_axis = points.select(axis).distinct().agg(F.collect_list(axis)).scalar()
    sums = sum_by(df, [group, axis], **{value: value})
    observed = sums.groupBy(group).agg(
        F.collect_list(F.struct(axis, value)).alias("known")
    )
    zero = F.lit(0).cast(sums.schema[value].dataType)
    zero_filled = F.transform(
        "missing", lambda point: F.struct(point.alias(axis), zero.alias(value))
    )
    with_missing = observed.withColumn(
        "missing", F.array_except(shared_axis, F.col("known")[axis])
    )
    return with_missing.select(
        group, F.sort_array(F.concat("known", zero_filled)).alias("series")
    )


def stack_series(df: DataFrame, group: str, axis: str, value: str) -> DataFrame:
    """Add each group's ``stack_lower`` and ``stack_upper`` bounds at each axis point, stacking in group order."""
    stacked = with_running_aggregates(
        materialize(df), [group], [axis], {"stack_lower": total(value)}
    )
    return stacked.withColumn("stack_upper", F.col("stack_lower") + F.col(value))
