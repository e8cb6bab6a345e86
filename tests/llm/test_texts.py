"""Test that vectorized operators give the same results regardless of how texts are batched or chunked."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import prose
from wardmill.llm import bpe, pii, queries, simhash
from wardmill.llm.kneser_ney import CharacterModel, extract_ngrams
from wardmill.llm.language import LanguageIdentifier
from wardmill.llm.licenses import LicenseScanner
from wardmill.llm.pii_examples import generate_training_data
from wardmill.llm.templates import readings
from wardmill.llm.texts import (
    ARROW_BATCH_BYTES_KEY,
    Texts,
    list_array,
    prepare_workers,
    slices_by_size,
    with_text_columns,
)

PARTS = [*" \n.,'@s1é中😀\x00", "cc", "by", "Dr", "Ann", "km", "a@b.c"]
PHRASES = [
    "\u3000",
    "\xa0",
    "\t",
    "'re",
    "cc by",
    " all rights reserved",
    "Dr. Ann Lee",
    " two hundred km",
    " a b c d",
]
SLICE_BYTES = "wardmill.llm.texts.SLICE_BYTES"


def rows(batch_fn, strings):
    columns = batch_fn(Texts.of(strings))
    return list(
        zip(
            *(
                column.to_pylist() if isinstance(column, pa.Array) else column
                for column in columns
            )
        )
    )


@pytest.fixture(scope="module")
def batch_functions(spark):
    tagger = pii.train_tagger(generate_training_data(spark, n_rows=200))
    ngrams, symbols = extract_ngrams(Texts.of(["some letters"]).code_points(), 3)
    model = CharacterModel(ngrams.rows, np.bincount(symbols.units), 30)
    return [
        lambda texts: simhash._compute_simhashes(texts, 4),
        bpe.Codec(queries.load_multilingual_vocabulary()).encode,
        lambda texts: [tagger.find(texts)],
        LanguageIdentifier(3, {"en": model}, {"en": 4.0}).predict,
        LicenseScanner().scan,
        lambda texts: [
            list_array(reading.offsets, reading.canonical)
            for reading in readings(texts)
        ],
    ]


@settings(deadline=None, database=None, max_examples=150)
@given(
    strings=st.lists(
        st.lists(st.sampled_from(PARTS), max_size=6).map("".join),
        min_size=1,
        max_size=5,
    )
)
@example(strings=["", ""])
@example(strings=["1", ".1", "km", "cc ", "by", "Dr", "Ann", "'", "s", " ", "s"])
def test_results_do_not_depend_on_batching(batch_functions, strings):
    for batch_fn in batch_functions:
        assert rows(batch_fn, strings) == [
            row for string in strings for row in rows(batch_fn, [string])
        ]


@settings(deadline=None, database=None, max_examples=150)
@given(
    string=st.lists(st.sampled_from(PARTS + PHRASES), max_size=14).map("".join),
    size=st.integers(1, 9),
)
@example(string="a  \n b\u3000 c\xa0\n\nDr. Ann Lee,  Bo 5 km cc \n by ", size=1)
def test_results_do_not_depend_on_chunking(batch_functions, string, size):
    for batch_fn in batch_functions:
        (unchunked,) = rows(batch_fn, [string])
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(SLICE_BYTES, size)
            (chunked,) = rows(batch_fn, [string])
        assert list(chunked) == [
            pytest.approx(value) if isinstance(value, float) else value
            for value in unchunked
        ]


def test_texts_are_split_only_at_allowed_boundaries(monkeypatch):
    def split_texts(strings, **kwargs):
        return [part.strings() for part in Texts.of(strings).parts(**kwargs)]

    monkeypatch.setattr(SLICE_BYTES, 3)
    assert split_texts(["a b cdefghi\nk"]) == [["a b"], [" cdefghi"], ["\nk"]]
    assert split_texts(["a b cdefghi\nk"], never_after=b"i") == [
        ["a b"],
        [" cdefghi\nk"],
    ]
    assert split_texts(["a b c", "d e f"]) == [["a b c", "d e f"]] and split_texts(
        [""]
    ) == [[""]]


def test_peak_memory_per_input_byte_is_bounded_for_long_text(
    batch_functions, monkeypatch
):
    monkeypatch.setattr(SLICE_BYTES, 10_000)
    rng = random.Random(0)
    long_text = Texts.of(["\n".join(prose(rng, 12) for _ in range(4000))])
    for batch_fn, max_memory_ratio in zip(
        batch_functions, [2, 8, 4, 3, 3, 16], strict=True
    ):
        batch_fn(long_text)
        tracemalloc.start()
        batch_fn(long_text)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak_bytes / len(long_text.units) < max_memory_ratio


def test_slices_respect_size_limit_except_for_oversized_items():
    slices = slices_by_size(np.array([4, 6, 0, 1, 30, 10]), limit=10)
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 6),
    ]


def test_preserves_session_configured_arrow_batch_size(spark):
    spark.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    prepare_workers(spark)
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    prepare_workers(spark)
    assert int(spark.conf.get(ARROW_BATCH_BYTES_KEY)) < 32 << 20


def test_malformed_and_null_texts_are_readable(spark):
    # The first text deliberately contains invalid UTF-8.
    docs = spark.range(1).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("bad"),
        F.lit(None).alias("missing"),
    )
    result = with_text_columns(
        docs,
        ["bad", "missing"],
        "a string, b string",
        lambda *columns: [t.strings() for t in columns],
    )
    assert result.select("a", "b").collect() == [("a�b", "")]
