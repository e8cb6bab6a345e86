"""Bag-of-words text classification that scales to any vocabulary size."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmill.functions.numbers import zero_if_null, sigmoid
from wardmill.models.softmax_head import SoftmaxHead, fit_head
from wardmill.operators.joins import lookup_join
from wardmill.sources.workspace import materialize

# Chi-square statistic at which a term's weight is halved (a p-value of about 1/600 for a binary label).
HALF_WEIGHT_CHI_SQUARE = 10.0

_HEAD_PENALTY = 1e-4

# Weights are stored as integer multiples of this unit, so their sums are order-independent.
_WEIGHT_UNIT = 1e-9


@dataclass(frozen=True)
class TermClassifier:
    """Sums per-term naive Bayes evidence and converts it to probabilities with a softmax layer.

    ``weights`` is a materialized table with one row per term; it is joined, never collected. Weights are shrunk
    for terms whose association with the label could be due to chance, which avoids overfitting to rare words.
    With no training rows, ``head`` is None and all classes are equally likely.
    """

    n_classes: int
    weights: DataFrame
    head: SoftmaxHead | None

    @classmethod
    def fit(
        cls, df: DataFrame, terms: Column, label_col: str, n_classes: int
    ) -> "TermClassifier":
        """Fit the classifier. Labels range from 0 to ``n_classes - 1``; ``terms`` is an array of strings."""
        row_id = F.monotonically_increasing_id()
        examples = materialize(
            df.select(row_id, F.array_distinct(terms), label_col).toDF(
                "row_id", "terms", "label"
            )
        )
        weights = materialize(_compute_term_weights(examples, n_classes))
        evidence = materialize(_with_evidence(examples, weights, n_classes))
        return cls(
            n_classes,
            weights,
            fit_head(
                evidence, "evidence", n_classes, "label", n_classes, _HEAD_PENALTY
            ),
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Replace the ``terms`` array with class ``probabilities``. The remaining columns must form a unique key."""
        if self.head is None:
            return df.drop("terms").withColumn(
                "probabilities", F.lit([1 / self.n_classes] * self.n_classes)
            )
        evidence = _with_evidence(
            df.withColumn("terms", F.array_distinct("terms")),
            self.weights,
            self.n_classes,
        )
        return self.head.with_probabilities(evidence, "evidence").drop("evidence")


def _compute_term_weights(examples: DataFrame, n_classes: int) -> DataFrame:
    """Compute the log lift of each term for each class, with shrinkage based on the chi-square statistic."""
    class_counts = [
        F.count_if(F.col("label") == k).alias(f"n_{k}") for k in range(n_classes)
    ]
    class_sizes = examples.agg(*class_counts).first()
    occurrences = examples.select(F.explode("terms").alias("_term"), "label")
    term_counts = occurrences.groupBy("_term").agg(
        F.count("*").alias("n"), *class_counts
    )

    doc_fraction = F.col("n") / max(sum(class_sizes), 1)
    deviations = (
        (F.col(f"n_{k}") - doc_fraction * size) ** 2 / size
        for k, size in enumerate(class_sizes)
        if size
    )
    chi_square = zero_if_null(
        F.try_divide(sum(deviations, F.lit(0.0)), doc_fraction * (1 - doc_fraction))
    )
    shrinkage_factor = sigmoid((chi_square - HALF_WEIGHT_CHI_SQUARE) / 2)

    def compute_weight(k: int) -> Column:
        prior = (class_sizes[k] + 1) / (sum(class_sizes) + n_classes)
        log_lift = F.log(
            (F.col(f"n_{k}") / prior + n_classes) / (F.col("n") + n_classes)
        )
        return (
            F.rint(shrinkage_factor * log_lift / _WEIGHT_UNIT)
            .cast("bigint")
            .alias(f"_weight_{k}")
        )

    return term_counts.select("_term", *map(compute_weight, range(n_classes)))


def _with_evidence(df: DataFrame, weights: DataFrame, n_classes: int) -> DataFrame:
    keys = df.drop("terms").columns
    weighted = lookup_join(
        df.select(*keys, F.explode_outer("terms").alias("_term")),
        weights,
        ["_term"],
        "left",
    )
    sums = (
        zero_if_null(F.sum(f"_weight_{k}")) * _WEIGHT_UNIT for k in range(n_classes)
    )
    return weighted.groupBy(*keys).agg(F.array(*sums).alias("evidence"))
