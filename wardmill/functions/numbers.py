"""Numeric expressions for parsing, NaN and infinity handling, and simple scoring."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardmill.functions.columns import ColumnOrName, as_column
from wardmill.functions.text import replace


def is_finite(number: ColumnOrName) -> Column:
    """Check whether a value is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(number) < math.inf


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), as_column(number))


def zero_if_null(number: ColumnOrName) -> Column:
    return F.coalesce(number, F.lit(0))


def _parse(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    without_commas = replace(text, ",")
    return F.when(
        without_commas.rlike(rf"\A{pattern}\z"), without_commas.try_cast(data_type)
    )


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a string like ``-1,204.50`` as a double, returning null for invalid input."""
    return _parse(text, r"-?[0-9]+(\.[0-9]+)?", "double")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a string like ``3,150,442`` as a bigint, returning null for invalid input."""
    return _parse(text, "-?[0-9]+", "bigint")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def sigmoid(logit: ColumnOrName) -> Column:
    return 1 / (1 + F.exp(-as_column(logit)))


def binarize(score: ColumnOrName, threshold: float = 0.0) -> Column:
    """Return 1 if the score is strictly above the threshold, otherwise 0 (including for null and NaN)."""
    return F.when(~F.isnan(score) & (as_column(score) > threshold), 1).otherwise(0)


def band_score(value: ColumnOrName, low: float, high: float) -> Column:
    """Return 1 for values between ``low`` and ``high`` inclusive, otherwise -1 (including for null and NaN)."""
    return F.when(as_column(value).between(low, high), 1).otherwise(-1)


def bin_index(value: Column, low: Column, high: Column, n_bins: int) -> Column:
    """Return the value's equal-width bin index. The last bin includes ``high``; an empty range maps to bin 0."""
    capped_index = F.least(
        F.floor(n_bins * (value - low) / (high - low)), F.lit(n_bins - 1)
    )
    return F.when(high > low, capped_index).otherwise(0).cast("int")


def label_by_last_digit(identifier: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return ``labels[id % 10]`` for a string ID, or null if its last character is not a digit."""
    digit = F.ascii(F.substring(identifier, -1, 1)) - ord("0")
    return F.get(F.array(*map(F.lit, labels[:10])), digit)
