"""Language identification by lowest character-model cross-entropy, with rejection of texts that fit no model."""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmill.llm import characters
from wardmill.llm.arrays import segment_sums
from wardmill.llm.kneser_ney import CharacterModel, iter_ngram_chunks
from wardmill.llm.texts import (
    Texts,
    clean_text,
    map_batches,
    pack_columns,
    slices_by_size,
    unpack_columns,
    with_text_columns,
)
from wardmill.operators.joins import lookup_join
from wardmill.operators.sizing import repartition_small_scan
from wardmill.sources.workspace import materialize, work_scope

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, surprise double, rejected boolean"

# Bits subtracted from each text's total before thresholding, so one unusual word does not get a short text rejected.
_GRACE_BITS = 64
_CALIBRATION_FOLDS = 8

# Calibration rounds up to this resolution, so tasks shuffle a few thousand counts per language instead of every row.
_STEPS_PER_BIT = 1024


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and the surprisal thresholds above which a text is rejected."""

    order: int
    models: dict[str, CharacterModel]
    limits: dict[str, float]

    def predict(self, texts: Texts) -> tuple:
        """Compute the prediction columns that ``with_language`` adds."""
        n_letters, n_symbols, bits = self._totals(texts)
        has_no_letters = n_letters == 0
        lengths = np.maximum(n_symbols, 1)
        if not self.models:
            nulls = pa.nulls(len(texts), pa.float64())
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                nulls,
                nulls,
                has_no_letters,
            )
        best_idx = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        surprisal = np.maximum(min_bits - _GRACE_BITS, 0) / lengths
        excess = (
            surprisal
            - np.array([self.limits[language] for language in self.models])[best_idx]
        )
        score = 1 / np.exp2(min_bits - bits).sum(axis=0) / (1 + np.exp2(2 * excess))
        return (
            np.where(
                has_no_letters,
                UNDETERMINED,
                np.array(list(self.models), object)[best_idx],
            ),
            np.where(has_no_letters, 0, score),
            pa.array(min_bits / lengths, mask=has_no_letters),
            pa.array(surprisal, mask=has_no_letters),
            has_no_letters | (excess > 0),
        )

    def _totals(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's letter count, symbol count and total surprisal in bits under each model."""
        n_letters, n_symbols = np.zeros((2, len(texts)), np.int64)
        bits = np.zeros((len(self.models), len(texts)))
        for ngrams, ngram_ids in iter_ngram_chunks(texts, self.order):
            n_letters += segment_sums(
                characters.letters()[ngrams.rows[:, -1]].take(ngram_ids.units),
                ngram_ids.offsets,
            )
            n_symbols += np.diff(ngram_ids.offsets)
            for model_idx, model in enumerate(self.models.values()):
                bits[model_idx] += segment_sums(
                    model.bits(ngrams).take(ngram_ids.units), ngram_ids.offsets, float
                )
        return n_letters, n_symbols, bits


def train_identifier(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    order: int = 4,
    false_rejections: float = 0.001,
    min_margin: float = 1.0,
    max_rows: int = 1_000_000,
    max_ngrams: int = 4_000_000,
) -> LanguageIdentifier:
    """Train a language identifier on rows with a label and at least one letter. Rows are not deduplicated.

    Spark counts every n-gram in up to ``max_rows`` full texts per language, sampled by text hash. N-grams are never
    pruned. Because the models are broadcast, the sample is repeatedly reduced to a quarter of its size until they
    hold at most ``max_ngrams`` n-grams (about 30 bytes each).

    Rejection thresholds are calibrated by cross-validation on all rows, regardless of those limits, with identical
    texts assigned to the same fold. Each language's threshold targets a false rejection rate of ``false_rejections``.
    It is at least ``min_margin`` bits above the language's median cross-entropy, so a corpus without outliers
    loses no rows. If no held-out text of a language is classified correctly, for example when it has only one text,
    its threshold falls back to the surprisal of a uniform distribution and a warning names the language.
    """
    non_null = labelled.where(F.isnotnull(lang))
    rows = non_null.select(
        F.col(lang).cast("string").alias("lang"), clean_text(text).alias("text")
    )
    fold = F.pmod(F.hash("text"), F.lit(_CALIBRATION_FOLDS))
    with work_scope(labelled.sparkSession):
        row_counts = materialize(rows.groupBy("lang").agg(F.count("*").alias("n_rows")))
        while True:
            is_sampled = F.pmod(F.xxhash64("text"), F.col("n_rows")) < max_rows
            sample = (
                lookup_join(repartition_small_scan(rows), row_counts, ["lang"])
                .where(is_sampled)
                .withColumn("fold", fold)
            )
            ngram_counts = materialize(
                _count_ngrams(sample.select("lang", "fold", "text"), order)
            )
            if ngram_counts.count() <= max_ngrams:
                break
            max_rows = min(max_rows, row_counts.agg(F.max("n_rows")).first()[0]) // 4
            if max_rows == 0:
                raise ValueError(
                    f"Even one text per language has more than max_ngrams={max_ngrams} n-grams."
                )
        count_table = ngram_counts.toArrow()
        held_out = [
            with_language(
                repartition_small_scan(rows).where(fold == fold_idx),
                _fit_models(count_table, order, without_fold=fold_idx),
            )
            for fold_idx in range(_CALIBRATION_FOLDS)
        ]
        thresholds = _calibrate_thresholds(
            reduce(DataFrame.union, held_out), false_rejections, min_margin
        )
    identifier = _fit_models(count_table, order)
    if uncalibrated := sorted(identifier.models.keys() - thresholds.keys()):
        warnings.warn(
            f"No held-out text of {uncalibrated} was recognised; rejection is uncalibrated.",
            stacklevel=2,
        )
    return replace(identifier, limits=identifier.limits | thresholds)


def with_language(
    docs: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy``, ``surprise`` and ``rejected``, based only on each full text.

    ``lang_pred`` is the language with the lowest ``cross_entropy``, in bits per symbol; ties are broken alphabetically.
    ``surprise`` is the cross-entropy minus an allowance for short texts, and a text is ``rejected`` if this exceeds
    the language's threshold. ``score``, from 0 to 1, is the language's posterior times a factor that is 1/2 at the
    threshold. Null texts and texts without letters are ``und``, score 0 and are rejected. If the identifier has no
    models, all texts are ``und`` and no others are rejected. Existing columns with the same names are replaced.
    """
    broadcast_identifier = docs.sparkSession.sparkContext.broadcast(identifier)
    return with_text_columns(
        docs,
        [text],
        _PREDICTION_SCHEMA,
        lambda texts: broadcast_identifier.value.predict(texts),
    )


def drop_rejected(
    docs: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Drop the rows that ``with_language`` rejects, leaving the columns unchanged."""
    return unpack_columns(
        with_language(pack_columns(docs, text=F.col(text)), identifier).where(
            ~F.col("rejected")
        ),
        docs,
    )


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    """Count each n-gram per language, with one count column per fold: ``n_0``, ``n_1`` and so on."""

    def iter_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, int, Texts]]:
        for batch in batches:
            groups = (
                batch.select(["lang", "fold"])
                .to_pandas()
                .groupby(["lang", "fold"])
                .indices
            )
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for (language, fold), row_idx in groups.items():
                for row_slice in slices_by_size(sizes[row_idx]):
                    yield language, fold, Texts.of(
                        batch["text"].take(row_idx[row_slice])
                    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for language, fold, texts in iter_slices(batches):
            for ngrams, ngram_ids in iter_ngram_chunks(texts, order):
                counts = np.bincount(ngram_ids.units)
                keys = Texts(
                    ngrams.rows.view(np.uint8).ravel(),
                    np.arange(len(counts) + 1) * 4 * order,
                ).to_arrow()
                yield pa.repeat(language, len(counts)), keys, np.full(
                    len(counts), fold
                ), counts

    partial_counts = map_batches(
        sample, "lang string, gram binary, fold int, n long", count_batches
    )
    fold_counts = (
        F.when(F.col("fold") == fold, F.col("n")).otherwise(0)
        for fold in range(_CALIBRATION_FOLDS)
    )
    return partial_counts.groupBy("lang", "gram").agg(
        *(F.sum(n).alias(f"n_{fold}") for fold, n in enumerate(fold_counts))
    )


def _fit_models(
    count_table: pa.Table, order: int, without_fold: int | None = None
) -> LanguageIdentifier:
    """Fit one model per language, with every threshold set to the surprisal of a uniform distribution."""
    ngrams = (
        Texts.of(count_table["gram"].combine_chunks())
        .units.view("<u4")
        .reshape(-1, order)
    )
    alphabet_size = len(np.unique(ngrams[:, -1])) + 1
    counts = sum(
        count_table[f"n_{fold}"].to_numpy()
        for fold in range(_CALIBRATION_FOLDS)
        if fold != without_fold
    )
    languages = count_table["lang"].combine_chunks().dictionary_encode()
    models = {}
    for language_idx, language in sorted(
        enumerate(languages.dictionary.to_pylist()), key=lambda entry: entry[1]
    ):
        mask = (languages.indices.to_numpy() == language_idx) & (counts > 0)
        if mask.any():
            models[language] = CharacterModel(ngrams[mask], counts[mask], alphabet_size)
    return LanguageIdentifier(
        order, models, dict.fromkeys(models, math.log2(alphabet_size))
    )


def _calibrate_thresholds(
    held_out: DataFrame, false_rejections: float, min_margin: float
) -> dict[str, float]:
    """Return the rejection threshold for each language with at least one correctly classified held-out text."""

    def quantile(metric: str, level: float) -> Column:
        # Exclude texts predicted as another language: they are probably mislabelled and would inflate the threshold.
        quantized = F.when(
            F.col("lang_pred") == F.col("lang"), F.ceil(F.col(metric) * _STEPS_PER_BIT)
        )
        return F.percentile(quantized, level) / _STEPS_PER_BIT

    threshold = F.greatest(
        quantile("surprise", 1 - false_rejections),
        quantile("cross_entropy", 0.5) + min_margin,
    )
    return dict(
        held_out.groupBy("lang").agg(threshold.alias("limit")).dropna().collect()
    )
