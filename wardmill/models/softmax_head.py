"""A softmax layer on top of encoder vectors, trained with Newton's method.

On a large table, training cost is dominated by the number of passes. Each pass aggregates the loss, gradient and
Hessian within the tasks, and training converges in about six passes where a first-order method needs dozens. The
Hessian grows quadratically with the number of weights, so this suits vectors of up to a few hundred dimensions.
"""

import json
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass, replace
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardmill.functions.vectors import softmax
from wardmill.sources.storage import safe_overwrite_writer
from wardmill.sources.workspace import ship_package

# Just enough regularization to keep the weights finite when the classes are linearly separable.
_WEAK_L2_PENALTY = 1e-6


@dataclass(frozen=True)
class SoftmaxHead:
    """A softmax classifier. ``weights`` has one row per class: a coefficient per feature, then the intercept."""

    weights: np.ndarray

    def with_probabilities(
        self, df: DataFrame, vector_col: str, output_col: str = "probabilities"
    ) -> DataFrame:
        """Add an array column of class probabilities."""

        def compute_logit(class_weights: list[float]) -> Column:
            products = F.zip_with(
                vector_col,
                F.lit(class_weights[:-1]),
                lambda feature, weight: feature * weight,
            )
            return F.aggregate(
                products, F.lit(class_weights[-1]), lambda acc, x: acc + x
            )

        scored = df.withColumn(
            output_col, F.array(*map(compute_logit, self.weights.tolist()))
        )
        return scored.withColumn(output_col, softmax(output_col, len(self.weights)))

    def save(self, spark: SparkSession, folder: str) -> None:
        payload = F.lit(json.dumps({"weights": self.weights.tolist()}))
        safe_overwrite_writer(
            spark.range(1, numPartitions=1).select(payload), folder
        ).text(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SoftmaxHead":
        return cls(np.array(json.loads(spark.read.text(folder).first()[0])["weights"]))


@dataclass(frozen=True)
class Evaluation:
    """Result of one pass at given weights. ``tallies`` holds row count, total loss and correct count per split."""

    weights: np.ndarray
    tallies: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray

    def loss_and_accuracy(self, held_out: bool) -> tuple[float | None, float | None]:
        n_rows, total_loss, n_correct = self.tallies[int(held_out)].tolist()
        return (total_loss / n_rows, n_correct / n_rows) if n_rows else (None, None)


def _batch_sums(batch: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
    n_classes, n_inputs = weights.shape
    vectors = batch.column("vector").flatten().to_numpy().reshape(-1, n_inputs - 1)
    inputs = np.column_stack([vectors, np.ones(len(vectors))])
    labels = batch.column("label").to_numpy()
    held_out = batch.column("held_out").to_numpy(zero_copy_only=False)

    logits = inputs @ weights.T
    logits -= logits.max(axis=1, keepdims=True)
    log_probabilities = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    losses = -log_probabilities[np.arange(len(labels)), labels]
    is_correct = logits.argmax(axis=1) == labels
    metric_sums = [
        [mask.sum(), losses[mask].sum(), is_correct[mask].sum()]
        for mask in (~held_out, held_out)
    ]

    inputs = inputs[~held_out]
    probabilities = np.exp(log_probabilities[~held_out])
    # Compute 1 - p by summing the other probabilities: subtraction loses precision that matters for very large inputs.
    complements = probabilities @ (1 - np.eye(n_classes))
    gradient = (
        np.where(
            np.eye(n_classes, dtype=bool)[labels[~held_out]],
            -complements,
            probabilities,
        ).T
        @ inputs
    )
    weighted = (probabilities[:, :, None] * inputs[:, None, :]).reshape(
        -1, weights.size
    )
    hessian = -weighted.T @ weighted
    for k in range(n_classes):
        block = slice(k * n_inputs, (k + 1) * n_inputs)
        hessian[block, block] = (weighted[:, block] * complements[:, [k]]).T @ inputs
    return np.concatenate([np.ravel(metric_sums), gradient.ravel(), hessian.ravel()])


def _evaluate(examples: DataFrame, weights: np.ndarray) -> Evaluation:
    """Evaluate the weights in one pass. Each task emits a vector of partial sums, which Spark adds element-wise."""
    n_slots = 6 + weights.size + weights.size**2

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (_batch_sums(batch, weights) for batch in batches), np.zeros(n_slots)
        )
        yield pa.record_batch({"slot": np.arange(n_slots), "part": sums})

    totals = (
        examples.mapInArrow(sum_partition, "slot bigint, part double")
        .groupBy("slot")
        .sum("part")
        .toArrow()
    )
    sums = np.zeros(n_slots)
    sums[totals[0].to_numpy()] = totals[1].to_numpy()
    metric_sums, gradient, hessian = np.split(sums, [6, 6 + weights.size])
    n_rows = max(metric_sums[0], 1)
    return Evaluation(
        weights,
        metric_sums.reshape(2, 3),
        gradient / n_rows,
        hessian.reshape(weights.size, -1) / n_rows,
    )


def _iter_newton_epochs(
    examples: DataFrame, shape: tuple[int, int], penalty: float
) -> Iterator[Evaluation]:
    """Yield the evaluation at zero weights, then one after each Newton step, indefinitely.

    The objective is the mean cross-entropy plus ``penalty`` times the sum of squared weights, excluding
    intercepts. The yielded gradients include this L2 penalty.
    """
    penalties = np.tile([penalty] * (shape[1] - 1) + [0.0], shape[0])

    def objective(state: Evaluation) -> float:
        return (
            state.loss_and_accuracy(False)[0] or 0.0
        ) + penalties @ state.weights.ravel() ** 2

    def evaluate(weights: np.ndarray) -> Evaluation:
        state = _evaluate(examples, weights)
        return replace(state, gradient=state.gradient + 2 * penalties * weights.ravel())

    ship_package(examples.sparkSession)
    examples = examples.persist()
    try:
        state = evaluate(np.zeros(shape))
        while True:
            yield state
            step = _solve_newton_step(
                state.curvature + np.diag(2 * penalties), state.gradient
            ).reshape(shape)
            while (
                objective(candidate := evaluate(state.weights - step))
                > objective(state) + 1e-12
            ):
                step /= 2
            state = candidate
    finally:
        examples.unpersist()


def _solve_newton_step(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve for the Newton step, scaling the Hessian to a unit diagonal so one very large feature cannot dominate."""
    scales = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
    # Use least squares because the Hessian is singular: shifting all intercepts by a constant has no effect.
    return (
        np.linalg.lstsq(
            hessian / np.outer(scales, scales), gradient / scales, rcond=1e-13
        )[0]
        / scales
    )


def _select_examples(
    df: DataFrame, vector_col: str, label: Column, held_out: Column
) -> DataFrame:
    return df.select(
        F.col(vector_col).alias("vector"),
        label.alias("label"),
        held_out.alias("held_out"),
    )


def fit_head(
    df: DataFrame,
    vector_col: str,
    n_features: int,
    label_col: str,
    n_classes: int,
    penalty: float,
    tolerance: float = 1e-8,
    max_steps: int = 200,
) -> SoftmaxHead | None:
    """Fit a softmax head on vectors of ``n_features`` finite values. Return None if there are no training rows.

    Training converges once all gradient entries are below ``tolerance`` in magnitude both before and after a step.
    Raises ArithmeticError if that takes more than ``max_steps``. Classes with no examples get probability 0.
    """
    counts = df.agg(
        *(F.count_if(F.col(label_col) == k) for k in range(n_classes))
    ).first()
    seen_labels = [k for k in range(n_classes) if counts[k]]
    if not seen_labels:
        return None
    examples = _select_examples(
        df,
        vector_col,
        F.array_position(F.lit(seen_labels), F.col(label_col)) - 1,
        F.lit(False),
    )
    with closing(
        _iter_newton_epochs(examples, (len(seen_labels), n_features + 1), penalty)
    ) as states:
        for previous, current in pairwise(islice(states, max_steps + 1)):
            if np.abs([previous.gradient, current.gradient]).max() < tolerance:
                break
        else:
            raise ArithmeticError(
                f"The softmax layer has not converged after {max_steps} steps."
            )
    weights = np.zeros((n_classes, n_features + 1))
    weights[:, -1] = -np.inf
    weights[seen_labels] = current.weights
    return SoftmaxHead(weights)


def training_history(
    df: DataFrame,
    vector_col: str,
    n_features: int,
    label_col: str,
    n_classes: int,
    held_out: Column,
    epochs: int,
) -> list[Evaluation]:
    """Return the evaluation after each of ``epochs`` steps. Held-out rows are evaluated but never trained on."""
    examples = _select_examples(df, vector_col, F.col(label_col), held_out)
    with closing(
        _iter_newton_epochs(examples, (n_classes, n_features + 1), _WEAK_L2_PENALTY)
    ) as states:
        training_loss, _ = next(states).loss_and_accuracy(held_out=False)
        return [] if training_loss is None else list(islice(states, epochs))
