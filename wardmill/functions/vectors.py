"""Expressions for arrays of logits, probabilities and features."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardmill.functions.columns import ColumnOrName, as_column
from wardmill.functions.numbers import is_finite


def is_finite_vector(vector: ColumnOrName, size: int) -> Column:
    """Check whether the array has exactly ``size`` elements, all finite. The result is never null."""
    # Null and -inf sort first, and +inf and NaN last, so only the first and last elements need checking.
    sorted_vec = F.sort_array(vector)
    is_valid = (
        (F.size(vector) == size)
        & is_finite(F.get(sorted_vec, 0))
        & is_finite(F.get(sorted_vec, size - 1))
    )
    return F.coalesce(is_valid, F.lit(False))


def softmax(logits: ColumnOrName, size: int) -> Column:
    """Convert ``size`` logits to probabilities, subtracting the maximum logit to avoid overflow."""
    exp_logits = [
        F.exp(F.get(logits, index) - F.array_max(logits)) for index in range(size)
    ]
    total = reduce(operator.add, exp_logits)
    return F.array(*(exp_logit / total for exp_logit in exp_logits))


def argmax(vector: ColumnOrName) -> Column:
    """Return the zero-based index of the first occurrence of the maximum value."""
    return (F.array_position(vector, F.array_max(vector)) - 1).cast("int")


def array_to_columns(vector: ColumnOrName, names: Sequence[str]) -> list[Column]:
    """Expand an array into one named column per element."""
    return [F.get(vector, index).alias(name) for index, name in enumerate(names)]


def one_hot(index: ColumnOrName, size: int, prefix: str) -> list[Column]:
    """One-hot encode ``index`` into ``size`` numbered columns. An out-of-range index yields all zeros."""
    return [
        (as_column(index) == i).cast("int").alias(f"{prefix}{i}") for i in range(size)
    ]
