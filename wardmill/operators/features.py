"""Feature preprocessing: scaling, categorical encoding and train/validation splits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmill.functions.columns import ColumnOrName
from wardmill.operators.grouping import count_by
from wardmill.operators.joins import lookup_join
from wardmill.operators.ordered import with_row_index
from wardmill.sources.workspace import materialize

VALID_SHARE = 0.2
SPLIT_SEED = 2020
_HASH_RANGE = 1 << 32


def standardize(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add z-scores using the sample standard deviation. ``columns`` maps output names to source columns.

    The result is 0 if the standard deviation is 0 or undefined. All statistics are computed in one pass.
    """
    moments = df.agg(
        *(F.array(F.avg(source), F.stddev_samp(source)) for source in columns.values())
    ).first()
    scaled = {
        name: (F.col(source) - mean) / stddev if stddev else F.lit(0.0)
        for (name, source), (mean, stddev) in zip(columns.items(), moments)
    }
    return df.withColumns(scaled)


def assemble_vector(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Replace numeric columns with one array of doubles, in order, for ``pyspark.ml``'s ``array_to_vector``."""
    return df.withColumn(output_col, F.array(*columns).cast("array<double>")).drop(
        *columns
    )


def build_category_index(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Return a table mapping each distinct non-null value to a ``category_no``, and the number of categories.

    Indices start at 0 and are assigned by descending frequency, with ties broken by code point order.
    """
    counts = materialize(count_by(df, [column], _frequency="*"))
    index = with_row_index(counts, [-F.col("_frequency"), column], name="category_no")
    return index.drop("_frequency"), counts.count()


def train_valid_subset(
    key: ColumnOrName, valid_share: float = VALID_SHARE, seed: int = SPLIT_SEED
) -> Column:
    """Assign about ``valid_share`` of the keys to ``valid`` and the rest to ``train``.

    The split hashes the seed and key, so unlike ``randomSplit`` it is independent of row order and partitioning.
    """
    if not 0 <= valid_share <= 1:
        raise ValueError("valid_share must lie from 0 to 1.")
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_HASH_RANGE))
    return F.when(hash_bucket < valid_share * _HASH_RANGE, "valid").otherwise("train")


def hold_out_groups(
    df: DataFrame, group_col: str, every_nth: int = 5, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``subset``, assigning exactly ``n_groups // every_nth`` whole groups to ``valid``, the rest to ``train``."""
    groups = materialize(df.select(group_col).distinct())
    indexed = with_row_index(groups, [F.xxhash64(F.lit(seed), group_col), group_col])
    subset = F.when(F.col("row_index") % every_nth == every_nth - 1, "valid").otherwise(
        "train"
    )
    return lookup_join(
        df, indexed.select(group_col, subset.alias("subset")), [group_col]
    )
