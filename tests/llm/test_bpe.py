import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, prose, read_table_rows
from wardmill.llm import bpe, queries
from wardmill.llm.pretokenize import find_piece_starts
from wardmill.llm.texts import Texts

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.text("''  \n\tstrevmldS1é中😀.\x00\x1c\x85\u3000", max_size=12),
        min_size=1,
        max_size=8,
    )
)
def test_pretokenization_matches_reference_regex(strings):
    texts = Texts.of(strings)
    pieces = Texts(
        texts.units, np.append(find_piece_starts(texts), len(texts.units))
    ).strings()
    assert pieces == [
        piece for string in strings for piece in regex.findall(PATTERN, string)
    ]


def test_encoding_matches_tiktoken_for_unicode_and_long_pieces(vocabulary, library):
    rng = random.Random(0)
    code_points = [
        code_point for code_point in range(0x32000) if not 0xD800 <= code_point < 0xE000
    ]
    strings = [
        f"a{chr(code_point)}'s 1{chr(code_point)}2"
        for code_point in rng.sample(code_points, 20_000)
    ]
    strings += [
        "a" * 20_001,
        " " * 5000 + "x",
        "".join(rng.choices("etaoin", k=20_000)),
        "<|endoftext|>",
    ]
    token_ids, _ = bpe.Codec(vocabulary).encode(Texts.of(strings))
    assert token_ids.to_pylist() == [
        library.encode_ordinary(string) for string in strings
    ]


def test_round_trip_and_offsets(spark, vocabulary, library):
    rows = [
        (1, "I'll say it's  fine,\n\nnaïve 中文!"),
        (2, prose(random.Random(1), 90_000)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = create_docs_df(spark, rows).withColumns(
        {"token_ids": F.lit("old"), "decoded": F.lit(1)}
    )
    result_rows = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect()
    assert Counter((row.doc_id, row.text) for row in result_rows) == Counter(rows)
    for row in result_rows:
        text_bytes = (row.text or "").encode()
        assert (
            row.token_ids == library.encode_ordinary(row.text or "")
            and row.decoded == text_bytes
        )
        slices = [
            text_bytes[start:end]
            for start, end in zip(
                row.token_offsets, [*row.token_offsets[1:], len(text_bytes)]
            )
        ]
        assert slices == [vocabulary.tokens[token_id] for token_id in row.token_ids]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    valid_id = vocabulary.tokens.index(b"a")
    token_id_lists = [[valid_id, valid_id], [], None, [valid_id, -1], [10**6], [None]]
    docs_df = spark.createDataFrame(
        [(token_ids,) for token_ids in token_id_lists], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(docs_df, vocabulary).collect()] == [
        b"aa",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary((b"a", b"b"))


def test_round_trip_query_matches_tiktoken(spark, small_dir, library):
    expected = []
    for row in read_table_rows(small_dir, "documents"):
        token_ids = library.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), row["text"])
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert sorted(
        map(tuple, queries.byte_pair_round_trip(spark, small_dir).collect())
    ) == sorted(expected)


def test_empty_table(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(create_docs_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
