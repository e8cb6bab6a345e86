import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import prose
from wardmill.llm.fingerprints import (
    SKETCH_WIDTH,
    compare_fingerprints,
    with_fingerprints,
)


def reference_digests(text):
    paragraph_counts = Counter(
        line.strip() for line in (text or "").encode().split(b"\n") if line.strip()
    )
    unsigned_digests = (
        xxh64_intdigest(line, 42 + n)
        for line, count in paragraph_counts.items()
        for n in range(count)
    )
    return {(digest + 2**63) % 2**64 - 2**63 for digest in unsigned_digests}


@pytest.fixture(scope="module")
def versions(spark):
    rng = random.Random(0)
    lines = [prose(rng, 6) for _ in range(30_000)]
    pairs = {
        "one edit in a very long text": (
            "\n".join(lines),
            "\n".join([*lines[:99], "new", *lines[100:]]),
        ),
        "nothing shared": ("\n".join(lines[:3000]), "\n".join(lines[3000:5000])),
        "moved and indented": ("a\nb\n\nc", " c\r\na\nb\n"),
        "repeated": ("a\na\na\nb", "a\nb\nb"),
        "null and blank": (None, " \n"),
        "emptied": ("ü", ""),
    }
    pairs |= {
        str(n): tuple("\n".join(rng.choices(lines[:n], k=n)) for _ in "ab")
        for n in range(1, 200)
    }
    rows = [(name, *pair) for name, pair in pairs.items()]
    pairs_df = spark.createDataFrame(rows, "name string, text string, new string")
    return with_fingerprints(
        pairs_df.coalesce(2).withColumn("fingerprint", F.lit(0)), versions=["new"]
    )


def test_peeling_recovers_exact_paragraph_diff(versions):
    rows_by_name = {row.name: row for row in versions.collect()}
    for row in rows_by_name.values():
        old = reference_digests(row.text)
        new = reference_digests(row.new)
        change = row.new_change
        assert (change.removed, change.added) == (sorted(old - new), sorted(new - old))
        assert change.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.fingerprint == change.fingerprint) == (old == new)
    assert rows_by_name["one edit in a very long text"].new_change.width == SKETCH_WIDTH
    assert rows_by_name["nothing shared"].new_change.width > 1000
    assert len({len(row.fingerprint) for row in rows_by_name.values()}) == 1


def test_stored_fingerprints_recover_small_diffs(versions):
    stored_df = versions.select(
        "name",
        "fingerprint",
        "new_change",
        F.col("new_change.fingerprint").alias("new"),
    )
    for row in compare_fingerprints(stored_df, "fingerprint", "new").collect():
        change = row.new_change
        expected = (
            (change.likeness, change.removed, change.added)
            if change.width == SKETCH_WIDTH
            else (None, [], [])
        )
        assert (row.likeness, row.removed, row.added) == expected


def test_paragraph_digest_matches_spark_xxhash64(spark):
    pair_df = spark.range(1).select(
        F.lit("kept\ngone").alias("text"), F.lit("kept").alias("new")
    )
    result_df = with_fingerprints(pair_df, versions=["new"])
    removed, digest = result_df.select(
        "new_change.removed", F.xxhash64(F.lit("gone"))
    ).first()
    assert removed == [digest]


def test_empty_table(spark):
    assert with_fingerprints(spark.createDataFrame([], "text string")).collect() == []
