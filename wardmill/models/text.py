"""Text classifiers as column expressions, with helpers for scoring batch and streaming DataFrames."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wardmill.functions.text import count_words
from wardmill.functions.vectors import argmax, array_to_columns, softmax
from wardmill.sources.workspace import ship_package


class TextModel(Protocol):
    """A classifier that produces one logit per label, in ``labels`` order, or null for null text."""

    name: str

    @property
    def labels(self) -> Sequence[str]: ...

    def logits(self, text: Column) -> Column: ...


@dataclass(frozen=True)
class LexiconModel:
    """Computes each label's logit as a count of its lexicon words in the text, or a constant. Runs in the JVM."""

    name: str
    evidence: Mapping[str, Sequence[str] | float]

    @property
    def labels(self) -> Sequence[str]:
        return list(self.evidence)

    def logits(self, text: Column) -> Column:
        values = (
            (
                F.lit(evidence)
                if isinstance(evidence, int | float)
                else count_words(text, evidence)
            )
            for evidence in self.evidence.values()
        )
        return F.when(
            text.isNotNull(), F.array(*(value.cast("double") for value in values))
        )


@dataclass(frozen=True)
class BatchModel:
    """Wraps a Python classifier. ``load()`` runs once per task and returns a function mapping texts to logits."""

    name: str
    labels: Sequence[str]
    load: Callable[[], Callable[[list[str]], ArrayLike]]
    batch_size: int = 64

    def logits(self, text: Column) -> Column:
        def load_with_shape_check() -> Callable[[list[str]], list]:
            predict = self.load()
            return (
                lambda texts: np.asarray(predict(texts), float)
                .reshape(len(texts), len(self.labels))
                .tolist()
            )

        return apply_in_batches(
            text, load_with_shape_check, pa.list_(pa.float64()), self.batch_size
        )


def apply_in_batches(
    text: Column,
    load_model: Callable[[], Callable[[list[str]], list]],
    return_type: pa.DataType,
    batch_size: int,
) -> Column:
    """Run batch inference on a text column with a Python model, preserving nulls.

    The model is never called with an empty batch. Texts are deduplicated within each Arrow batch and sorted
    by length, which avoids most padding in transformer models.
    """

    @F.arrow_udf(from_arrow_type(return_type))
    def run_model(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = load_model()
        for arrow_batch in arrow_batches:
            texts = arrow_batch.to_pylist()
            distinct_texts = sorted(
                set(texts) - {None}, key=lambda value: (len(value), value)
            )
            predictions = {}
            for start in range(0, len(distinct_texts), batch_size):
                batch = distinct_texts[start : start + batch_size]
                predictions.update(zip(batch, predict(batch), strict=True))
            yield pa.array([predictions.get(value) for value in texts], return_type)

    ship_package(SparkSession.active())
    return run_model(text)


def score_text(df: DataFrame, column: str, models: Sequence[TextModel]) -> DataFrame:
    """Add ``<model>_logit_<label>`` and ``<model>_prob_<label>`` for every model and label."""
    scored = df.withColumns(
        {f"_{model.name}": model.logits(F.col(column)) for model in models}
    )
    score_cols = []
    for model in models:
        logits_col = f"_{model.name}"
        for kind, values in (
            ("logit", logits_col),
            ("prob", softmax(logits_col, len(model.labels))),
        ):
            score_cols += array_to_columns(
                values, [f"{model.name}_{kind}_{label}" for label in model.labels]
            )
    return scored.select(*df.columns, *score_cols)


def with_class(df: DataFrame, column: str, model: TextModel) -> DataFrame:
    """Add ``<model>_class``, the label with the largest logit. Ties go to the label listed first."""
    output_col = f"{model.name}_class"
    scored = df.withColumn(output_col, model.logits(F.col(column)))
    return scored.withColumn(
        output_col, F.get(F.lit(list(model.labels)), argmax(output_col))
    )


def with_log_odds(
    df: DataFrame, output_col: str, text: Column, model: TextModel
) -> DataFrame:
    """Add the log odds: the ``positive`` minus the ``negative`` logit, or a single-label model's only logit."""
    labels = list(model.labels)
    logits = F.col(output_col)
    log_odds = (
        logits[0]
        if len(labels) == 1
        else logits[labels.index("positive")] - logits[labels.index("negative")]
    )
    return df.withColumn(output_col, model.logits(text)).withColumn(
        output_col, log_odds
    )
