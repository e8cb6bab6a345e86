"""Compute per-group data for histogram, density and violin plots from a column's finite values."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmill.functions.numbers import bin_index, is_finite, zero_if_null
from wardmill.operators.grouping import count_by, sum_by
from wardmill.operators.joins import lookup_join
from wardmill.operators.quantiles import value_counts
from wardmill.operators.rows import union_tables, project
from wardmill.sources.workspace import materialize

DENSITY_FLOOR = 1e-12

# Beyond this many bandwidths the Gaussian kernel underflows to exactly 0 in double precision.
_KERNEL_CUTOFF = 39

# At this resolution, replacing a cell's values with their mean changes non-negligible kernel terms by under 1%.
_CELLS_PER_BANDWIDTH = 32


def melt_finite(
    df: DataFrame,
    ids: Sequence[str],
    columns: Mapping[str, str],
    label: str,
    value: str,
) -> DataFrame:
    """Unpivot to one row per finite value. ``columns`` maps each output label to its source column."""
    melted = project(df, *ids, **columns).unpivot(
        list(ids), list(columns), label, value
    )
    return melted.filter(is_finite(value))


def bin_counts(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    bins: int = 20,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_values`` for each non-empty bin, along with its group's ``low`` and ``high`` bounds.

    Subgroups in ``split_by`` are counted separately but share their group's bin edges.
    """
    finite_df = df.filter(is_finite(value_col))
    bounds = finite_df.groupBy(*by).agg(
        F.min(value_col).alias("low"), F.max(value_col).alias("high")
    )
    bin_no = bin_index(F.col(value_col), F.col("low"), F.col("high"), bins)
    binned = lookup_join(finite_df, bounds, by).withColumn("bin_no", bin_no)
    return count_by(binned, [*by, "low", "high", *split_by, "bin_no"], n_values="*")


def histogram(
    df: DataFrame, value_col: str, by: Sequence[str], bins: int = 20
) -> DataFrame:
    """Count values in equal-width bins from min to max, including empty bins. A constant group gets one bin."""
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin_no")
    count_map = F.map_from_entries(F.collect_list(F.struct("bin_no", "n_values")))
    groups = (
        bin_counts(df, value_col, by, bins)
        .groupBy(*by, "low", "high")
        .agg(count_map.alias("filled"))
    )
    all_bins = F.explode(
        F.sequence(F.lit(0), F.when(high > low, bins - 1).otherwise(0))
    )
    return project(
        groups.withColumn("bin_no", all_bins),
        *by,
        "bin_no",
        bin_lower=low + bin_no * (high - low) / bins,
        bin_upper=low + (bin_no + 1) * (high - low) / bins,
        n_values=zero_if_null(F.try_element_at("filled", bin_no)),
    )


def density(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    points: int = 100,
    exact: bool = True,
) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` at ``points`` evenly spaced positions ``x`` from min to max.

    The bandwidth follows Scott's rule: sample standard deviation times ``n ** -0.2``. Constant groups are omitted.
    Duplicate values are pre-aggregated, and each kernel is evaluated only at grid points within its cutoff. With
    ``exact=False``, nearby values are binned too, so the shuffle size no longer grows with cardinality.
    """
    if points < 2:
        raise ValueError("A density needs at least two grid points.")
    finite_df = (
        df.filter(is_finite(value_col)).dropna(subset=list(by)).select(*by, value_col)
    )
    low = F.col("low")
    high = F.col("high")
    bandwidth = F.col("bandwidth")
    point_no = F.col("point_no")
    group_stats = materialize(
        finite_df.groupBy(*by)
        .agg(
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
            F.count("*").alias("n_values"),
            (F.stddev_samp(value_col) * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
        )
        .filter((high > low) & (bandwidth > 0))
    )
    if exact:
        counts = value_counts(finite_df, value_col, by)
    else:
        cell = F.floor(
            (F.col(value_col) - low) / bandwidth * _CELLS_PER_BANDWIDTH
        ).alias("cell")
        by_cell = lookup_join(finite_df, group_stats, by).groupBy(*by, cell)
        counts = by_cell.agg(F.avg(value_col).alias(value_col), F.count("*").alias("n"))

    x = low + point_no * (high - low) / (points - 1)
    step = (high - low) / (points - 1)
    radius = _KERNEL_CUTOFF * bandwidth
    first = F.greatest(
        F.floor((F.col(value_col) - low - radius) / step), F.lit(0)
    ).cast("int")
    last = F.least(
        F.ceil((F.col(value_col) - low + radius) / step), F.lit(points - 1)
    ).cast("int")
    distance = (x - F.col(value_col)) / bandwidth
    kernel = F.exp(-distance * distance / 2) / (bandwidth * math.sqrt(2 * math.pi))
    support_points = lookup_join(counts, group_stats, by).withColumn(
        "point_no", F.explode(F.sequence(first, last))
    )
    full_grid = group_stats.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    )
    terms = union_tables(
        project(
            support_points,
            *by,
            "point_no",
            x=x,
            term=kernel * F.col("n") / F.col("n_values"),
        ),
        project(full_grid, *by, "point_no", x=x),
    )
    curve = sum_by(terms, [*by, "point_no", "x"], density="term")
    return curve.withColumn(
        "density",
        F.when(F.col("density") < DENSITY_FLOOR, 0.0).otherwise(F.col("density")),
    )
