import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, prose, read_table_rows
from wardmill.llm import queries
from wardmill.llm.repeats import (
    ShardingConfig,
    drop_repeated_passages,
    with_repeated_spans,
)
from wardmill.llm.suffix_array import permuted_lcp, suffix_array


def reference_spans(rows, width):
    """Return (doc_id, removed spans, remaining bytes) for each row by counting every byte window."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        covered = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if counts[text[start : start + width]] > 1:
                covered[start : start + width] = b"\1" * width
        spans = tuple(match.span() for match in re.finditer(b"\1+", covered))
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte for byte, is_removed in zip(text, covered) if not is_removed
                ),
            )
        )
    return results


def reference_shared_spans(rows, width):
    """Return each row's shared word spans, based on the document frequency of each word window."""
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    first_offsets_by_doc = [
        {text[i : i + width]: i for i in reversed(range(len(text) - width + 1))}
        for text in texts
    ]
    doc_frequency = Counter(
        window for first_offsets in first_offsets_by_doc for window in first_offsets
    )
    results = []
    for text, first_offsets in zip(texts, first_offsets_by_doc):
        covered = bytearray(len(text))
        for window, start in first_offsets.items():
            if doc_frequency[window] > 1:
                covered[start : start + width] = b"\1" * width
        results.append(tuple(match.span() for match in re.finditer(b"\1+", covered)))
    return results


def collect_spans(df):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


def check_suffix_array(data: bytes):
    symbols = np.frombuffer(data, np.uint8)
    order = suffix_array(symbols)
    assert order.tolist() == sorted(range(len(data)), key=lambda start: data[start:])
    predecessors, lcp_lengths = permuted_lcp(symbols, order)
    prefixes = (
        os.path.commonprefix([data[start:], data[prev_start:]])
        for start, prev_start in enumerate(predecessors)
    )
    assert lcp_lengths.tolist() == list(map(len, prefixes))


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=60), st.integers(1, 5))
def test_suffix_array_of_short_strings(symbols, copies):
    check_suffix_array(bytes(symbols) * copies)


def test_suffix_array_of_text_long_enough_for_vectorized_path():
    rng = random.Random(3)
    passages = [prose(rng, 20) for _ in range(120)]
    check_suffix_array(
        (" ".join(rng.choices(passages, k=200)) + "z" * 500 + "ab" * 300).encode()
    )


def test_spans_for_duplicates_embedded_passages_and_periodic_text(spark):
    rng = random.Random(4)
    passage = prose(rng, 200)
    at_threshold = "".join(rng.choices("xyz", k=400))
    below_threshold = "".join(rng.choices("uvw", k=399))
    rows = [
        *((n, f"{prose(rng, 90)}{passage}{prose(rng, n)}") for n in range(40)),
        *((100 + n, f"{n}{at_threshold}{n}{below_threshold}{n}") for n in range(2)),
        (200, "a" * 400),
        (201, "b" * 401),
        (202, "cd" * 201),
        (203, prose(rng, 30) * 4),
        (204, f"{prose(rng, 50_000)} {at_threshold} {prose(rng, 20_000)}"),
        (205, below_threshold[:200]),
        (206, below_threshold[200:] + "0"),
        *[(207, prose(rng, 100))] * 3,
        (None, passage),
        *EDGE_CASE_ROWS,
    ]
    docs = create_docs_df(spark, rows).withColumns(
        {"kept": F.lit(1), "id_hash": F.lit(2)}
    )
    assert collect_spans(with_repeated_spans(docs)) == Counter(
        reference_spans(rows, 400)
    )


@pytest.mark.parametrize("width", [1, 44])
def test_result_does_not_depend_on_sharding(spark, width):
    rng = random.Random(width)
    phrases = ["".join(rng.choices("abé", k=rng.randint(5, 40))) for _ in range(6)] + [
        "a" * 70,
        "ab" * 40,
    ]
    rows = [
        (
            n % 110,
            "".join(rng.choices(phrases, k=rng.randint(0, 6))) + prose(rng, n % 7),
        )
        for n in range(120)
    ]
    rows += [(500, "Q"), *[(501, prose(rng, 30))] * 9]
    small_shards = ShardingConfig(
        region_windows=50, rare_runs=3, shard_runs=6, array_bytes=2000
    )
    assert collect_spans(
        with_repeated_spans(
            create_docs_df(spark, rows), min_bytes=width, sharding=small_shards
        )
    ) == Counter(reference_spans(rows, width))


def test_dropping_passages_preserves_other_columns_and_valid_utf8(spark, as_if_large):
    docs = create_docs_df(
        spark, [(1, "one shared é"), (2, "two shared è"), (3, None)]
    ).withColumn("kept", F.lit(7))
    actual = drop_repeated_passages(docs, min_bytes=6).collect()
    assert sorted(actual) == [(1, "one\ufffd", 7), (2, "two\ufffd", 7), (3, None, 7)]


@pytest.mark.parametrize("width", [1, 9])
def test_shared_words_do_not_depend_on_sharding(spark, width):
    rng = random.Random(width)
    phrases = [prose(rng, rng.randint(2, 12)) for _ in range(6)] + [
        "a " * 20,
        "a b " * 12,
        "a\x00 " * 9,
    ]
    rows = [
        (
            n % 110,
            " ".join([*rng.choices(phrases, k=rng.randint(0, 6)), prose(rng, n % 7)]),
        )
        for n in range(120)
    ]
    rows += [
        (500, "only here " * 40),
        *[(501, prose(rng, 30))] * 9,
        *[(None, prose(rng, 30))] * 2,
        *EDGE_CASE_ROWS,
    ]
    small_shards = ShardingConfig(
        region_windows=20, rare_runs=3, shard_runs=6, array_bytes=2000
    )
    actual = with_repeated_spans(
        create_docs_df(spark, rows), sharding=small_shards, shared_words=width
    ).collect()
    expected = [
        (doc_id, spans)
        for (doc_id, _), spans in zip(rows, reference_shared_spans(rows, width))
    ]
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.shared))) for row in actual
    ) == Counter(expected)


def test_query_reports_shared_passages_too_short_to_remove(spark, tmp_path):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(51)]
    passage = " ".join(words)
    intra_doc_repeat = " ".join(words).upper()
    rows = [
        (1, f"one {passage} first"),
        (2, f"{prose(rng, 90_000)} {passage} second"),
        (3, "\n\t".join(words)),
        (4, " ".join(words[:50])),
        (5, f"{intra_doc_repeat} and {intra_doc_repeat}"),
        (6, None),
    ]
    create_docs_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(queries.repeated_passages(spark, str(tmp_path)).collect())
    assert [row.n_removed for row in actual] == [0] * 6
    assert [row.n_shared_words for row in actual] == [51, 51, 51, 0, 0, 0]


def test_query_matches_reference(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, spans, remaining), (_, text) in zip(
            reference_spans(rows, 400), rows
        )
    ]
    n_shared = [
        sum(end - start for start, end in spans)
        for spans in reference_shared_spans(rows, 51)
    ]
    expected = [(*row, n_words) for row, n_words in zip(expected, n_shared)]
    assert any(row[2] for row in expected)
    assert any(n_shared)
    assert sorted(
        map(tuple, queries.repeated_passages(spark, small_dir).collect())
    ) == sorted(expected)


def test_empty_table(spark):
    assert with_repeated_spans(create_docs_df(spark, [])).collect() == []
