"""Natural language inference on premise-hypothesis pairs: entailment (0), neutral (1) or contradiction (2)."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmill.functions.text import non_empty, unwrap_translation, words
from wardmill.functions.vectors import argmax, array_to_columns, is_finite_vector
from wardmill.models.rewriting import Rewriter
from wardmill.models.softmax_head import SoftmaxHead, fit_head, training_history
from wardmill.models.term_classifier import TermClassifier
from wardmill.operators.features import SPLIT_SEED, VALID_SHARE, train_valid_subset
from wardmill.operators.joins import anti_join, merge_left
from wardmill.operators.ordered import with_row_index
from wardmill.operators.rows import fill_nulls_from, filter_equal, project
from wardmill.sources.workspace import materialize

N_CLASSES = 3
SEQUENCE_LENGTH = 100
VECTOR_SIZE = 16
HEAD_PENALTY = 0.005
EPOCHS = 10

# Maps each English column to the source column used as a fallback when there is no translation.
SOURCE_TEXT_COLUMNS = {"en_premise": "premise", "en_hypothesis": "hypothesis"}

HISTORY_SCHEMA = pa.schema(
    {
        "epoch": pa.int32(),
        "weights": pa.list_(pa.float64()),
        **dict.fromkeys(("loss", "accuracy", "val_loss", "val_accuracy"), pa.float64()),
    }
)


def is_labelled() -> Column:
    return (F.col("dataset") == "train") & F.col("label").between(0, N_CLASSES - 1)


def join_translations(pairs: DataFrame, translations: DataFrame) -> DataFrame:
    """Left join each pair to all its stored translations, falling back to the source text where there is none."""
    unwrapped = project(
        translations,
        "pair_id",
        **{name: unwrap_translation(name) for name in SOURCE_TEXT_COLUMNS},
    )
    joined = merge_left(
        pairs.select("pair_id", "dataset", "label", *SOURCE_TEXT_COLUMNS.values()),
        unwrapped,
        ["pair_id"],
    )
    return fill_nulls_from(joined, SOURCE_TEXT_COLUMNS).select(
        "pair_id", "dataset", *SOURCE_TEXT_COLUMNS, "label"
    )


def deduplicate_translations(translations: DataFrame) -> DataFrame:
    """Return one row per translated pair, choosing deterministically among its non-empty texts."""
    agg_exprs = (
        F.max(non_empty(unwrap_translation(name))).alias(name)
        for name in SOURCE_TEXT_COLUMNS
    )
    return translations.groupBy("pair_id").agg(*agg_exprs)


def with_english_text(pairs: DataFrame, translations: DataFrame) -> DataFrame:
    """Like ``join_translations``, but return exactly one row per pair so that none is overweighted in training."""
    return fill_nulls_from(
        pairs.join(deduplicate_translations(translations), "pair_id", "left"),
        SOURCE_TEXT_COLUMNS,
    )


def find_untranslated_pairs(pairs: DataFrame, translations: DataFrame) -> DataFrame:
    """Return the non-English pairs that have no stored translation."""
    is_non_english = F.coalesce(
        F.col("lang_abv") != "en", F.col("lang_name") != "English"
    )
    non_english_pairs = pairs.filter(is_non_english).select(
        "pair_id", "lang_abv", *SOURCE_TEXT_COLUMNS.values()
    )
    return anti_join(non_english_pairs, translations, ["pair_id"])


def translate_missing(
    pairs: DataFrame, translations: DataFrame, translator: Rewriter
) -> DataFrame:
    """Run ``translator`` on ``find_untranslated_pairs`` output to produce ``en_premise`` and ``en_hypothesis``."""
    untranslated = project(
        find_untranslated_pairs(pairs, translations),
        "pair_id",
        language="lang_abv",
        **SOURCE_TEXT_COLUMNS,
    )
    texts = untranslated.unpivot(
        ["pair_id", "language"], list(SOURCE_TEXT_COLUMNS), "side", "text"
    )
    pivot_exprs = (
        F.max(F.when(F.col("side") == name, F.col("text"))).alias(name)
        for name in SOURCE_TEXT_COLUMNS
    )
    return (
        translator.rewrite(texts)
        .groupBy("pair_id", F.col("language").alias("lang_abv"))
        .agg(*pivot_exprs)
    )


def split(
    pairs: DataFrame, valid_share: float = VALID_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Split the labelled training pairs by adding a ``subset`` column set to ``train`` or ``valid``."""
    labelled = filter_equal(pairs, dataset="train").filter(F.isnotnull("label"))
    return labelled.withColumn(
        "subset", train_valid_subset("pair_id", valid_share, seed)
    )


def with_subsets(pairs: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``subset``: ``train`` or ``valid`` for labelled pairs, ``test`` for test pairs. Other pairs are dropped."""
    is_test = F.col("dataset") == "test"
    subset = F.when(is_test, "test").otherwise(train_valid_subset("pair_id", seed=seed))
    return pairs.filter(is_test | is_labelled()).withColumn("subset", subset)


def _lexical_features() -> Column:
    """Return the hypothesis words, plus terms for the count and bucketed fraction of those not in the premise."""
    hypothesis_words = F.col("hypothesis_words")
    n_new_words = F.col("n_new_words")
    ratio_bucket = F.floor(
        5 * n_new_words / F.greatest(F.size(hypothesis_words), F.lit(1))
    )
    novelty_terms = F.array(
        F.format_string("new words: %d", n_new_words),
        F.format_string("new fifths: %d", ratio_bucket),
    )
    return F.concat(hypothesis_words, novelty_terms)


def classify_by_lexical_features(
    pairs: DataFrame, translations: DataFrame, seed: int = SPLIT_SEED
) -> DataFrame:
    """Train on the English text and return ``probabilities`` and ``prediction`` for labelled and test pairs."""
    english_pairs = with_english_text(with_subsets(pairs, seed), translations)
    tokenized = english_pairs.withColumn(
        "hypothesis_words", F.array_distinct(words("en_hypothesis"))
    )
    n_new_words = F.size(F.array_except("hypothesis_words", words("en_premise")))
    features = materialize(
        project(
            tokenized,
            "pair_id",
            "subset",
            "label",
            "hypothesis_words",
            n_new_words=n_new_words,
        )
    )
    model = TermClassifier.fit(
        filter_equal(features, subset="train"), _lexical_features(), "label", N_CLASSES
    )
    scored = model.classify(
        project(features, "pair_id", "subset", "label", terms=_lexical_features())
    )
    return project(
        scored,
        "pair_id",
        "subset",
        "label",
        "probabilities",
        prediction=argmax("probabilities"),
    )


def _filter_valid_vectors(pairs: DataFrame, vector_size: int) -> DataFrame:
    return pairs.filter(is_finite_vector("encoder_vector", vector_size))


def fit_pair_head(
    pairs: DataFrame, vector_size: int = VECTOR_SIZE, penalty: float = HEAD_PENALTY
) -> SoftmaxHead | None:
    """Fit a softmax head on the labelled pairs' valid encoder vectors. Return None if there are none."""
    labelled = _filter_valid_vectors(pairs, vector_size).filter(is_labelled())
    return fit_head(
        labelled, "encoder_vector", vector_size, "label", N_CLASSES, penalty
    )


def predict_with_head(pairs: DataFrame, head: SoftmaxHead | None) -> DataFrame:
    """Return ``prob_0`` to ``prob_2`` and ``prediction`` for pairs with a valid vector; empty if ``head`` is None."""
    if head is None:
        scored = pairs.limit(0).withColumn(
            "probabilities", F.lit(None).cast("array<double>")
        )
    else:
        scored = head.with_probabilities(
            _filter_valid_vectors(pairs, head.weights.shape[1] - 1), "encoder_vector"
        )
    probabilities = array_to_columns(
        "probabilities", [f"prob_{label}" for label in range(N_CLASSES)]
    )
    return project(
        scored, "pair_id", "dataset", *probabilities, prediction=argmax("probabilities")
    )


def head_history(
    pairs: DataFrame, epochs: int = EPOCHS, vector_size: int = VECTOR_SIZE
) -> DataFrame:
    """Return weights, loss and accuracy after each epoch. Every fifth pair in ID order is held out for validation."""
    labelled = (
        _filter_valid_vectors(pairs, vector_size)
        .filter(is_labelled())
        .select("pair_id", "encoder_vector", "label")
    )
    indexed = materialize(with_row_index(labelled, ["pair_id"]).drop("pair_id"))
    is_validation = F.col("row_index") % 5 == 4
    states = training_history(
        indexed,
        "encoder_vector",
        vector_size,
        "label",
        N_CLASSES,
        is_validation,
        epochs,
    )
    rows = [
        (
            epoch,
            state.weights.ravel().tolist(),
            *state.loss_and_accuracy(False),
            *state.loss_and_accuracy(True),
        )
        for epoch, state in enumerate(states, start=1)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(HISTORY_SCHEMA.names, row)) for row in rows], HISTORY_SCHEMA
    )
    return pairs.sparkSession.createDataFrame(table)
