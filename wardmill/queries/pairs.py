"""Sentence pair preparation and classification queries. Tables: sentence_pairs, pair_translations."""

from pyspark.sql import DataFrame, SparkSession

from wardmill.jobs.pairs import make_submission
from wardmill.models.rewriting import PhraseTable
from wardmill.models.tokenizing import Vocabulary, encode_text, resolve_tokenizer_path
from wardmill.operators.rows import filter_equal
from wardmill.plans import pairs
from wardmill.sources.csv import write_csv_concurrently
from wardmill.sources.tables import read_table
from wardmill.sources.workspace import new_work_path, work_scope


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentence_pairs")


def _read_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_translations")


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the case-insensitive word vocabulary. See ``resolve_tokenizer_path`` for the search locations."""
    return Vocabulary.from_file(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), frame=(49406, 49407)
    )


def prepare_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored translations to get the English premise and hypothesis of each pair."""
    return pairs.join_translations(
        _pairs(spark, data_dir), _read_translations(spark, data_dir)
    )


def pairs_awaiting_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-English pairs that have no stored translation yet."""
    return pairs.find_untranslated_pairs(
        _pairs(spark, data_dir), _read_translations(spark, data_dir)
    )


def translate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate the remaining non-English pairs to English with the pretrained phrase model in translation_phrases."""
    translator = PhraseTable(read_table(spark, data_dir, "translation_phrases"))
    return pairs.translate_missing(
        _pairs(spark, data_dir), _read_translations(spark, data_dir), translator
    )


def encode_pairs(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each pair as 100 token ids with an attention mask."""
    text_cols = ["premise", "hypothesis"]
    pairs_df = _pairs(spark, data_dir).select("pair_id", *text_cols)
    return encode_text(
        pairs_df, text_cols, load_vocabulary(tokenizer_dir), pairs.SEQUENCE_LENGTH
    ).drop(*text_cols)


def train_valid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/validation split of the labelled pairs."""
    return pairs.split(_pairs(spark, data_dir)).select("pair_id", "label", "subset")


def pair_classifier_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all labelled and test pairs by running the end-to-end job on train, test and translation CSVs."""
    pairs_df = _pairs(spark, data_dir).drop("encoder_vector")
    target_path = new_work_path(spark, "submission")
    with work_scope(spark):
        sources_by_path = {
            new_work_path(spark, "train"): filter_equal(pairs_df, dataset="train").drop(
                "dataset"
            ),
            new_work_path(spark, "test"): filter_equal(pairs_df, dataset="test").drop(
                "dataset", "label"
            ),
            new_work_path(spark, "translations"): _read_translations(spark, data_dir),
        }
        write_csv_concurrently(sources_by_path)
        return make_submission(spark, *sources_by_path, target_path).select(
            "pair_id", "subset", "prediction"
        )


def pair_head_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the softmax head to convergence on the encoder vectors and return each pair's class probabilities."""
    pairs_df = _pairs(spark, data_dir)
    return pairs.predict_with_head(pairs_df, pairs.fit_pair_head(pairs_df))


def pair_head_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights, loss and accuracy of the softmax head after each of ten epochs."""
    return pairs.head_history(_pairs(spark, data_dir))
