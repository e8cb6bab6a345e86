"""Evaluation metrics for classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmill.functions.columns import ColumnOrName, as_column
from wardmill.functions.vectors import argmax

PROBABILITY_CLIP = 1e-7


def classification_metrics(
    df: DataFrame,
    label: str,
    probabilities: ColumnOrName,
    by: Sequence[str] = (),
    prediction: ColumnOrName | None = None,
) -> DataFrame:
    """Compute ``n_rows``, ``accuracy`` and mean ``cross_entropy`` per group.

    ``probabilities`` is an array with one entry per class, and ``prediction`` defaults to its argmax.
    Rows whose label is not a valid class index are excluded.
    """
    predicted = argmax(probabilities) if prediction is None else as_column(prediction)
    label_probability = F.get(probabilities, F.col(label))
    clipped = F.least(
        F.greatest(label_probability, F.lit(PROBABILITY_CLIP)),
        F.lit(1 - PROBABILITY_CLIP),
    )
    return (
        df.filter(label_probability.isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg((predicted == F.col(label)).cast("int")).alias("accuracy"),
            F.avg(-F.log(clipped)).alias("cross_entropy"),
        )
    )
