"""Tests for custom text models, tokenization, translation and summarization."""

import json
import math
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from tests.compare import assert_same_rows, run_sql
from tests.plain_pages import evidence
from tests.tiny_onnx import build_token_sum_model
from wardmill.jobs import sentiment as sentiment_jobs
from wardmill.models.pretrained import load_pretrained_classifier
from wardmill.models.rewriting import PhraseTable, TextGenerator
from wardmill.models.text import BatchModel, score_text
from wardmill.models.tokenizing import encode_text
from wardmill.plans import pairs as pair_plans
from wardmill.plans.sentiment import BINARY_MODEL, score_reviews
from wardmill.queries import pairs
from wardmill.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize("batch_size", [1, 50])
def test_python_model_matches_native_spark_model(spark, awkward_dir, batch_size):
    def predict(texts):
        assert 0 < len(texts) <= batch_size
        tokenized_texts = [
            [word.lower() for word in re.findall("[A-Za-z]+", text)] for text in texts
        ]
        lexicons = (["poor", "worse", "failed"], ["good", "better", "improved"])
        return [
            [sum(map(words.count, lexicon)) for lexicon in lexicons]
            for words in tokenized_texts
        ]

    model = BatchModel("binary", ["negative", "positive"], lambda: predict, batch_size)
    reviews_df = read_table(spark, awkward_dir, "labelled_reviews").select(
        "review_id", "sentence"
    )
    assert_same_rows(
        score_text(reviews_df, "sentence", [model]),
        score_text(reviews_df, "sentence", [BINARY_MODEL]),
    )
    assert_same_rows(score_reviews(reviews_df, model), score_reviews(reviews_df))


def test_custom_model_scores_each_text_once(spark):
    scored_count = spark.sparkContext.accumulator(0)

    def predict(texts):
        scored_count.add(len(texts))
        return [[0.0, 1.0]] * len(texts)

    model = BatchModel("m", ["negative", "positive"], lambda: predict)
    reviews_df = spark.range(20).select(
        F.col("id").alias("review_id"), F.col("id").cast("string").alias("sentence")
    )
    score_text(reviews_df, "sentence", [model]).collect()
    score_reviews(reviews_df, model).collect()
    assert scored_count.value == 40


def test_onnx_model_scores_long_text_without_truncation(spark, tmp_path):
    model_dir = tmp_path / "tiny-v1.0"
    model_dir.mkdir()
    tokenizer = Tokenizer(
        models.WordLevel(
            {"<pad>": 0, "<s>": 1, "</s>": 2, "good": 3, "?": 4}, unk_token="?"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "<s> $A </s>", special_tokens=[("<s>", 1), ("</s>", 2)]
    )
    tokenizer.enable_truncation(4)
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "config.json").write_text(
        json.dumps({"id2label": {"1": "POSITIVE", "0": "NEGATIVE"}})
    )
    (model_dir / "model.onnx").write_bytes(
        build_token_sum_model(np.array([[9, 9], [0, 0], [0, 0], [0, 3], [1, 0]]))
    )

    texts_df = spark.createDataFrame(
        pa.table({"text": ["good", "", None, "a " * 11 + "good"]})
    ).coalesce(1)
    scored_df = score_text(
        texts_df,
        "text",
        [load_pretrained_classifier(str(model_dir), max_tokens=6, batch_size=2)],
    )
    logits_df = scored_df.select("tiny_v1_0_logit_negative", "tiny_v1_0_logit_positive")
    assert_same_rows(logits_df, [(0.0, 3.0), (0.0, 0.0), (None, None), (11 / 3, 1.0)])


def test_encode_pairs_uses_longest_first_truncation(spark, awkward_dir):
    tokenizer = Tokenizer.from_str(pairs.load_vocabulary().definition)
    tokenizer.encode_special_tokens = True
    expected = []
    for pair in pq.read_table(f"{awkward_dir}/sentence_pairs.parquet").to_pylist():
        premise_ids, hypothesis_ids = (
            tokenizer.encode(pair[column] or "").ids
            for column in ("premise", "hypothesis")
        )
        while len(premise_ids) + len(hypothesis_ids) > 97:
            (
                premise_ids
                if len(premise_ids) > len(hypothesis_ids)
                else hypothesis_ids
            ).pop()
        input_ids = [49406, *premise_ids, 49407, *hypothesis_ids, 49407]
        padding = [0] * (100 - len(input_ids))
        expected.append(
            (pair["pair_id"], input_ids + padding, [1] * len(input_ids) + padding)
        )
    assert_same_rows(pairs.encode_pairs(spark, awkward_dir), expected)


def test_encode_text_adds_special_tokens_and_padding(spark):
    vocabulary = pairs.load_vocabulary()
    ((a_id,),) = vocabulary.tokenize(["a"])
    encoded_df = encode_text(
        spark.createDataFrame(pa.table({"text": ["A", "a a a"]})),
        ["text"],
        vocabulary,
        4,
    )
    assert_same_rows(
        encoded_df,
        [
            ("A", [49406, a_id, 49407, 0], [1, 1, 1, 0]),
            ("a a a", [49406, a_id, a_id, 49407], [1] * 4),
        ],
    )


def test_translates_only_non_english_pairs_without_stored_translation(
    spark, awkward_dir
):
    tables = (
        read_table(spark, awkward_dir, name)
        for name in ("sentence_pairs", "pair_translations")
    )
    stub_translator = TextGenerator(
        lambda: lambda texts: [f"<{text}>" for text in texts]
    )
    expected_sql = """SELECT pair_id, lang_abv, '<' || premise || '>', '<' || hypothesis || '>'
                  FROM sentence_pairs ANTI JOIN pair_translations USING (pair_id) WHERE lang_abv <> 'en'"""
    assert_same_rows(
        pair_plans.translate_missing(*tables, stub_translator),
        run_sql(awkward_dir, expected_sql),
    )


def test_phrase_table_recovers_stored_translations_in_every_language(spark, medium_dir):
    table_names = ("sentence_pairs", "pair_translations", "translation_phrases")
    pairs_df, translations_df, phrases_df = (
        read_table(spark, medium_dir, name) for name in table_names
    )
    references = {
        row.pair_id: row.en_premise
        for row in pair_plans.deduplicate_translations(translations_df).collect()
    }
    matches_by_language = defaultdict(list)
    for row in pair_plans.translate_missing(
        pairs_df, translations_df.limit(0), PhraseTable(phrases_df)
    ).collect():
        if references.get(row.pair_id) and row.en_premise and row.lang_abv:
            reference_words = re.findall(r"\w+", references[row.pair_id].lower())
            matches_by_language[row.lang_abv] += [
                word in reference_words
                for word in re.findall(r"\w+", row.en_premise.lower())
            ]
    assert (
        len(matches_by_language) == 6
        and min(map(np.mean, matches_by_language.values())) > 0.85
    )
    pending_df = pairs.pairs_awaiting_translation(spark, medium_dir).select(
        "pair_id", F.isnull("premise")
    )
    assert_same_rows(
        pairs.translate_pairs(spark, medium_dir).select(
            "pair_id", F.isnull("en_premise")
        ),
        pending_df,
    )


def test_phrases_are_selected_by_coverage_then_weight(spark, as_if_large):
    entries = [
        *[
            ("xx", "ab", "old", 0.5),
            ("xx", "ab", "no", 0.5),
            ("xx", "ab", "bad", math.nan),
            ("xx", "ab", "", 0.9),
        ],
        *[
            ("xx", "cd", "way", 0.5),
            ("xx", "ab cd", "never", 0.3),
            ("xx", "cd ab", "unlikely", 0.2),
        ],
        ("xx", None, "nothing", 1.0),
        *[
            ("zh", "一", "one", 0.5),
            ("zh", "一二", "twelve", 0.9),
            ("zh", "二三", "more", 0.5),
        ],
    ]
    phrases_df = spark.createDataFrame(
        [(n, *entry) for n, entry in enumerate(entries)], SCHEMAS["translation_phrases"]
    )
    cases = [
        ("xx", "ab cd, cd ab abc?", "never, way no abc?"),
        ("xx", "ab " * 30_000, "no " * 30_000),
        ("zh", "一二三四五。ab", "one more 四五。ab"),
        ("yy", "ab", "ab"),
        ("xx", "", ""),
        ("xx", None, None),
    ]
    rows = [(n, *case[:2]) for n, case in enumerate(cases)]
    texts_df = spark.createDataFrame(rows, "n int, language string, text string")
    assert_same_rows(
        PhraseTable(phrases_df).rewrite(texts_df),
        [(n, case[0], case[2]) for n, case in enumerate(cases)],
    )


def test_load_vocabulary_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        pairs.load_vocabulary()


def test_save_scored_abstracts_uses_custom_summarizer(spark, awkward_dir, tmp_path):
    stub_summarizer = TextGenerator(
        lambda: lambda texts: [f'"good"\n{text[:9]}' for text in texts]
    )
    pages_df = read_table(spark, awkward_dir, "journal_pages")
    output_dir = str(tmp_path)
    row = (
        sentiment_jobs.save_scored_abstracts(
            spark, pages_df, output_dir, stub_summarizer
        )
        .filter("row_index = 3")
        .first()
    )
    assert (
        row.summary == f'"good"\n{row.abstract[:9]}'
        and row.summary_score == np.subtract(*evidence(row.summary))
    )
    abstract_df = sentiment_jobs.look_up_abstract(spark, output_dir, 3)
    assert abstract_df.collect() == [(row.abstract, row.group_sentences, row.summary)]
    assert sentiment_jobs.chart_abstracts(spark, output_dir, types=[]).collect() == []
