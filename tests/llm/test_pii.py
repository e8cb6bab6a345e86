import hashlib
import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, prose, read_table_rows
from wardmill.llm import crf, pii, queries
from wardmill.llm.pii_examples import generate_training_data
from wardmill.llm.pii_patterns import find_pattern_spans
from wardmill.llm.texts import Texts

# All names, numbers and credentials here are synthetic test data.
MASKING_CASES = {
    "😀 write to jo.doe+x@mail.example.org or zoë.b@example.com today": "😀 write to [EMAIL] or [EMAIL] today",
    "from 192.0.2.17, not 300.1.1.1": "from [IP], not 300.1.1.1",
    "pay with 4111 1111 1111 1111 but not 4111111111111112 please": "pay with [CARD] but not 4111111111111112 please",
    "ring +1 (202) 555-0143 or else (202) 555-0178 tonight": "ring [PHONE] or else [PHONE] tonight",
    "we met Dr. Ada Quill at 12 Elm Street in spring": "we met Dr. [NAME] at [ADDRESS] in spring",
    'set token = "0123456789abcdef0123456789abcdef01234567" first': 'set token = "[SECRET]" first',
    "the form lists SSN: 000-12-3456 twice": "the form lists SSN: [IDENTITY] twice",
}
NON_PII_TEXTS = [
    "Released under the Apache License, Version 2.0. See section 4.1.2 on page 17.",
    "The Grand Canyon had 1,250,000 visitors in 2019-2020, up 3.5% by 2021-03-04.",
    "The key is under the mat and the road is long.",
]


def reference_pattern_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def luhn_sum(value):
        return sum(
            int(char)
            for i, digit in enumerate(extract_digits(value)[::-1])
            for char in str(digit << i % 2)
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and luhn_sum(value) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train_tagger(generate_training_data(spark))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._-+ (é0",
                "a@b.c",
                "1.2.",
                "255",
                "256",
                "0007",
                "+49 30",
                "4111111111111111",
            ]
        )
    )
)
def test_patterns_match_reference_regexes(parts):
    assert list(find_pattern_spans("".join(parts))) == reference_pattern_spans(
        "".join(parts)
    )


def test_patterns_take_linear_time_on_long_runs():
    assert (
        list(
            find_pattern_spans(
                "7" * 300_000 + " @ " + "a" * 300_000 + " 1.1.1." + "9" * 9000
            )
        )
        == []
    )


def test_viterbi_and_marginals_match_brute_force(monkeypatch):
    monkeypatch.setattr(crf, "_SEQUENCES_AT_ONCE", 2)
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 8, 9, 13])
    sequences = crf.PackedSequences(rng.integers(1, 5, 13), offsets)
    model = crf.Field(
        rng.normal(size=(2 * crf.REACH + 1, 5, 3)),
        3 * rng.normal(size=(3, 3)),
        rng.normal(size=3),
    )
    token_order = np.argsort(sequences.tokens)
    scores = model.scores(sequences)[token_order]
    best_path = []
    log_partition = 0
    marginals = np.zeros((13, 3))
    for start, end in pairwise(offsets):
        weights = {
            path: np.exp(
                scores[range(start, end), path].sum()
                + model.transitions[path[:-1], path[1:]].sum()
            )
            for path in product(range(3), repeat=end - start)
        }
        best_path += max(weights, key=weights.get)
        log_partition += np.log(sum(weights.values()))
        for path, weight in weights.items():
            marginals[range(start, end), path] += weight / sum(weights.values())
    assert model.decode(sequences).tolist() == best_path
    actual_log_partition, actual_marginals, _ = model.expectations(
        sequences, model.scores(sequences)
    )
    assert actual_log_partition == pytest.approx(log_partition) and np.allclose(
        actual_marginals[token_order], marginals
    )


def test_precision_and_recall_on_held_out_examples(spark, tagger):
    rows = pii.with_pii_spans(generate_training_data(spark, seed=1), tagger).collect()

    def get_spans(column):
        # Exclude cards: the synthetic numbers are random digits, which the Luhn check correctly rejects.
        return {
            (row.text, *span[:3])
            for row in rows
            for span in row[column]
            if span.kind != "card"
        }

    expected = get_spans("spans")
    predicted = get_spans("pii_spans")
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


def test_learns_new_entity_type_from_labelled_table(spark):
    rows = [
        (f"ticket AB-{1000 + n} closed in {1990 + n}", [("ticket", 7, 14)])
        for n in range(20)
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    custom_tagger = pii.train_tagger(
        spark.createDataFrame(
            [*rows, (None, None), ("x", [(None, 0, 1), None])], schema
        )
    )
    assert custom_tagger.find(Texts.of(["see ZZ-4711 from 2020"])) == [
        [("ticket", 4, 11, False)]
    ]
    untrained_tagger = pii.train_tagger(spark.createDataFrame([], schema))
    assert untrained_tagger.find(Texts.of(["a@b.c", ""])) == [
        [("email", 0, 5, True)],
        [],
    ]


def test_masking(spark, tagger):
    long_text = prose(random.Random(0), 70_000)
    expected = (
        MASKING_CASES
        | {text: text for text in NON_PII_TEXTS}
        | {f"{long_text} a@b.example": f"{long_text} [EMAIL]"}
    )
    docs = create_docs_df(spark, [*enumerate(expected), *EDGE_CASE_ROWS]).withColumn(
        "masked", F.lit(1)
    )
    actual = pii.mask_pii(docs, tagger).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row, 1) for row in [*enumerate(expected.values()), *EDGE_CASE_ROWS]
    )


def test_query_matches_reference(spark, medium_dir):
    actual = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, medium_dir).collect()
    }
    for document in read_table_rows(medium_dir, "documents"):
        row, base_spans = actual.pop(document["doc_id"]), reference_pattern_spans(
            document["text"]
        )
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in base_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert ("secret:" in row.spans) == ('token = "' in document["text"].lower())
        assert re.search("[0-9@]", document["text"]) or row.spans == ""
    assert not actual


def test_empty_table(spark, tagger):
    assert pii.mask_pii(create_docs_df(spark, []), tagger).collect() == []
