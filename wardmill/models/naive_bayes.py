"""A naive Bayes classifier for a few numeric features, robust to outliers in both training and inference."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardmill.functions.vectors import argmax
from wardmill.operators.distributions import melt_finite
from wardmill.operators.quantiles import quantiles

# Degrees of freedom of the Student's t distribution, and its interquartile range at unit scale.
_DEGREES_OF_FREEDOM = 6
_IQR_TO_SCALE_RATIO = 1.435

_MIN_SPREAD = 1e-9


@dataclass(frozen=True)
class RobustNaiveBayes:
    """Naive Bayes with Student's t likelihoods instead of Gaussian ones, fitted from exact medians and quartiles.

    Each row in ``classes`` holds a ``label``, its ``n_rows``, and the location (``centre``) and scale (``spread``)
    of each ``feature``.
    """

    classes: Sequence[Row]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        max_classes: int = 1000,
    ) -> "RobustNaiveBayes":
        """Fit the model on all rows.

        Raises ValueError for more than ``max_classes`` classes, since each adds a term to the prediction expression.
        """
        labelled = df.withColumn("label", F.col(label_col).cast("string"))
        feature_values = melt_finite(
            labelled,
            ["label"],
            dict(zip(feature_cols, feature_cols)),
            "feature",
            "value",
        )
        scale = F.greatest(
            (F.col("q3") - F.col("q1")) / _IQR_TO_SCALE_RATIO, F.lit(_MIN_SPREAD)
        )
        params = F.struct("feature", F.col("q2").alias("centre"), scale.alias("spread"))
        by_class = quantiles(feature_values, "value", ["label", "feature"]).groupBy(
            "label"
        )
        class_stats = by_class.agg(
            F.max("n_values").alias("n_rows"),
            F.sort_array(F.collect_list(params)).alias("shapes"),
        )
        classes = class_stats.orderBy("label").limit(max_classes + 1).collect()
        if len(classes) > max_classes:
            raise ValueError(
                f"{label_col} has more than max_classes={max_classes} values."
            )
        return cls(classes)

    def with_prediction(
        self, df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add each row's most likely label as a string column, or null if the model was fitted on no rows."""
        scores = F.array(*map(self._score, self.classes)).cast("array<double>")
        labels = F.array(*(F.lit(row.label) for row in self.classes)).cast(
            "array<string>"
        )
        return df.withColumn(output_col, scores).withColumn(
            output_col, F.get(labels, argmax(output_col))
        )

    @staticmethod
    def _score(class_stats: Row) -> Column:
        """Return a root of the unnormalised posterior, which preserves class ranking and avoids per-row logarithms."""
        coefficient = class_stats.n_rows / math.prod(
            params.spread for params in class_stats.shapes
        )
        score = F.lit(coefficient ** (2 / (_DEGREES_OF_FREEDOM + 1)))
        for feature, location, scale in class_stats.shapes:
            deviation = F.col(feature) - location
            score /= 1 + deviation * deviation / (_DEGREES_OF_FREEDOM * scale**2)
        return score
