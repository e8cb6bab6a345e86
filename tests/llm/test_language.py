import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, prose, read_table_rows
from wardmill.llm import language, queries
from wardmill.llm.kneser_ney import CharacterModel, NGrams, extract_ngrams
from wardmill.llm.texts import Texts

LABELLED_SCHEMA = "text string, lang string"


def other_prose(rng, n_words):
    """Generate text in a second synthetic language."""
    return prose(rng, n_words).translate(str.maketrans("bdfgaé", "xwzhüy"))


def to_code_point_matrix(strings):
    return np.array([list(map(ord, string)) for string in strings], np.uint32)


def reference_kneser_ney(counts, ngram, alphabet_size):
    if not ngram:
        return 1 / alphabet_size
    lower_order_prob = reference_kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:], alphabet_size
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 60), lang)
        for lang, generate_text in (("aa", prose), ("bb", other_prose))
        for _ in range(150)
    ]
    return spark.createDataFrame(
        [*rows, rows[0], (None, "cc"), ("123", "dd"), ("qqq qqq", None)],
        LABELLED_SCHEMA,
    ).coalesce(3)


@pytest.fixture(scope="module")
def identifier(labelled):
    return language.train_identifier(labelled)


def test_ngrams_ignore_case_and_do_not_cross_text_boundaries():
    ngrams, texts = extract_ngrams(
        Texts.of(["Ab, 12 É!", "", "?", "b"]).code_points(), 3
    )
    ngram_strings = ["".join(map(chr, ngram)) for ngram in ngrams.rows[texts.units]]
    assert ngram_strings == ["  a", " ab", "ab ", "b é", " é ", "  b", " b "]
    assert texts.offsets.tolist() == [0, 5, 5, 5, 7]


def test_model_matches_reference_interpolated_kneser_ney():
    text = "".join(random.Random(1).choices("abcdef", [9, 5, 3, 2, 1, 1], k=300))
    counts = Counter(text[start : start + 3] for start in range(298))
    model = CharacterModel(
        to_code_point_matrix(counts), np.array(list(counts.values())), 7
    )
    for context in ("aa", "ef", "za", "az"):
        ngrams = [context + symbol for symbol in "abcdefz"]
        probabilities = np.exp2(-model.bits(NGrams(to_code_point_matrix(ngrams))))
        assert probabilities == pytest.approx(
            [reference_kneser_ney(counts, ngram, 7) for ngram in ngrams], rel=1e-5
        )
        assert probabilities.sum() == pytest.approx(1, rel=1e-5)


def test_prediction_uses_full_text_and_rejects_unknown_languages(spark, identifier):
    rng = random.Random(2)
    expected = {
        prose(rng, 30).upper(): ("aa", False),
        other_prose(rng, 8): ("bb", False),
        f"{prose(rng, 1000)} {other_prose(rng, 90_000)}": ("bb", False),
        None: ("und", True),
        "": ("und", True),
        "12 + 34 😀 \u0301": ("und", True),
    }
    unknown_texts = [
        "это совсем другой язык и другие буквы",
        "".join(rng.choices("abdefgiklmnoprstu ", k=300)),
    ]
    docs_df = create_docs_df(
        spark, list(enumerate([*expected, *unknown_texts]))
    ).withColumn("score", F.lit("old"))
    rows_by_text = {
        row.text: row for row in language.with_language(docs_df, identifier).collect()
    }
    assert list(identifier.models) == ["aa", "bb"]
    assert {
        text: (rows_by_text[text].lang_pred, rows_by_text[text].rejected)
        for text in expected
    } == expected
    assert all(
        rows_by_text[text].rejected and rows_by_text[text].lang_pred in ("aa", "bb")
        for text in unknown_texts
    )
    assert all(
        0 <= row.score <= 1 and (row.score < 0.5) == row.rejected
        for row in rows_by_text.values()
    )


def test_filter_preserves_columns_and_duplicate_rows(spark, identifier):
    valid_rows = [(None, "bado kine lumo"), (1, "tasi pore"), (1, "tasi pore")]
    docs_df = create_docs_df(spark, [*valid_rows, *EDGE_CASE_ROWS[:3]]).withColumn(
        "rejected", F.lit(True)
    )
    result_rows = language.drop_rejected(docs_df, identifier).collect()
    assert Counter(map(tuple, result_rows)) == Counter(
        (*row, True) for row in valid_rows
    )


def test_exceeding_max_ngrams_downsamples_training_rows(labelled, identifier):
    capped_identifier = language.train_identifier(labelled, max_ngrams=9000)
    texts = Texts.of([prose(random.Random(3), 200), other_prose(random.Random(3), 200)])
    predicted_langs, _, entropies, *_ = capped_identifier.predict(texts)
    assert list(predicted_langs) == ["aa", "bb"] and all(
        entropies.to_numpy() > identifier.predict(texts)[2].to_numpy()
    )


def test_false_rejection_rate_matches_target_with_small_training_sample(spark):
    rng = random.Random(4)
    labelled_df = spark.createDataFrame(
        [(prose(rng, 60), "aa") for _ in range(4000)], LABELLED_SCHEMA
    ).coalesce(2)
    strict_identifier = language.train_identifier(
        labelled_df, order=2, false_rejections=0.25, min_margin=-1, max_rows=40
    )
    *_, rejected = strict_identifier.predict(
        Texts.of([prose(rng, 60) for _ in range(2000)])
    )
    assert rejected.mean() == pytest.approx(0.25, abs=0.06)


def test_threshold_calibration_includes_all_rows_and_rare_languages(spark):
    rng = random.Random(6)
    rows = [
        (generate_text(rng, 60), lang)
        for lang, generate_text in (("aa", prose), ("bb", other_prose))
        for _ in range(40)
    ]
    rows_with_fold = (
        spark.createDataFrame(rows, LABELLED_SCHEMA)
        .withColumn("fold", F.pmod(F.hash("text"), F.lit(8)))
        .collect()
    )
    rare_lang_rows = [
        row for row in rows_with_fold if row.lang == "bb" and row.fold != 0
    ][:6]
    training_rows = [row for row in rows_with_fold if row.lang == "aa"] + rare_lang_rows
    labelled_df = spark.createDataFrame(
        [*(row[:2] for row in training_rows), ("один текст", "cc")], LABELLED_SCHEMA
    ).coalesce(1)
    with pytest.warns(UserWarning, match=r"\['cc'\]"):
        thresholds = language.train_identifier(
            labelled_df, false_rejections=0, min_margin=-9
        ).limits

        alphabet_size = (
            len(set("".join(row.text for row in training_rows) + "один текст")) + 1
        )
        expected = {"aa": 0, "bb": 0, "cc": math.log2(alphabet_size)}
        for row in training_rows:
            other_fold_texts = [
                other.text
                for other in training_rows
                if other.lang == row.lang and other.fold != row.fold
            ]
            ngrams, ngram_ids = extract_ngrams(
                Texts.of(other_fold_texts).code_points(), 4
            )
            model = CharacterModel(
                ngrams.rows, np.bincount(ngram_ids.units), alphabet_size
            )
            fold_identifier = language.LanguageIdentifier(
                4, {row.lang: model}, {row.lang: 0}
            )
            expected[row.lang] = max(
                expected[row.lang],
                fold_identifier.predict(Texts.of([row.text]))[3][0].as_py(),
            )
        assert thresholds == pytest.approx(expected, abs=0.002)


def test_in_distribution_texts_are_not_rejected(identifier):
    rng = random.Random(5)
    *_, rejected = identifier.predict(
        Texts.of([prose(rng, rng.randint(1, 200)) for _ in range(3000)])
    )
    assert not rejected.any()


def test_ties_are_broken_alphabetically(spark):
    tied_identifier = language.train_identifier(
        spark.createDataFrame([("abc", "y"), ("abc", "x")], LABELLED_SCHEMA)
    )
    predicted_langs, scores, *_ = tied_identifier.predict(Texts.of(["abc"]))
    assert predicted_langs[0] == "x" and math.isclose(scores[0], 0.5, abs_tol=0.05)


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    rows = queries.document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
    assert np.mean([row.rejected for row in rows]) < 0.02


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_identifier = language.train_identifier(
        spark.createDataFrame([], LABELLED_SCHEMA)
    )
    rows = (
        language.with_language(
            create_docs_df(spark, [(1, "some words"), (2, None)]), empty_identifier
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score, row.rejected) for row in rows] == [
        ("und", 0, False),
        ("und", 0, True),
    ]
    assert (
        language.drop_rejected(create_docs_df(spark, []), empty_identifier).collect()
        == []
    )
