import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, prose, read_table_rows
from wardmill.llm import queries
from wardmill.llm.automaton import SuffixAutomaton
from wardmill.llm.license_texts import BASE_PHRASES, LICENSE_NOTICES
from wardmill.llm.licenses import LicenseScanner, Template, with_licenses
from wardmill.llm.texts import Texts

NOTICES = dict(LICENSE_NOTICES)


def find_notices(text):
    return [
        finding
        for finding in LicenseScanner().scan(Texts.of([text]))[1][0]
        if finding.kind == "notice"
    ]


def reference_base_columns(text):
    words = [
        word.decode()
        for word in re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    ]
    matches = [
        (start, label)
        for label, phrase in BASE_PHRASES
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=1, max_size=8), max_size=5),
    st.text("abcd", max_size=20),
)
def test_automaton_matches_brute_force(sequences, stream):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(
        zip(*automaton.matching_statistics(stream)), 1
    ):
        match_lengths = [
            size
            for size in range(1, end + 1)
            if any(stream[end - size : end] in seq for seq in sequences)
        ]
        assert length == max(match_lengths, default=0)
        assert sorted(automaton.whole_sequences(state, length)) == [
            seq_id for seq_id, seq in enumerate(sequences) if stream[:end].endswith(seq)
        ]
        assert sorted(automaton.occurrences(state)) == [
            (seq_id, position)
            for seq_id, seq in enumerate(sequences)
            for position in range(1, len(seq) + 1)
            if seq[:position].endswith(stream[end - length : end])
        ]


@pytest.mark.parametrize("label", NOTICES)
def test_each_notice_is_distinguished_from_similar_licenses(label):
    commented = "# " + NOTICES[label].upper().replace("\n", "\n# ")
    (finding,) = find_notices(f"x y {commented}")
    assert (finding.label, finding.first_word, finding.coverage) == (label, 2, 1)


def test_matches_edited_notice_as_one_span_and_rejects_reordered_notice():
    edited = (
        NOTICES["mit"]
        .replace("any person", "each and every company")
        .replace("merge, publish, ", "")
    )
    n_words = len(re.findall(r"\w+", edited))
    findings = find_notices(f"{edited} and again {edited}")
    assert [finding[:3] for finding in findings] == [
        (0, n_words, "mit"),
        (n_words + 2, 2 * n_words + 2, "mit"),
    ]
    assert 0.9 < findings[0].coverage < 1
    words = NOTICES["mit"].split()
    assert (
        find_notices(
            " ".join(" ".join(words[start : start + 8]) for start in range(96, -1, -8))
        )
        == []
    )


def test_custom_templates():
    scanner = LicenseScanner(
        [Template("echo", "no no", "phrase"), Template("short", "keep out")]
    )
    assert [
        finding[:3]
        for finding in scanner.scan(Texts.of(["No, no, no: keep out"]))[1][0]
    ] == [
        (0, 2, "echo"),
        (1, 3, "echo"),
        (3, 5, "short"),
    ]
    with pytest.raises(ValueError, match="needs a word"):
        LicenseScanner([Template("blank", "...")])


def test_query_matches_brute_force(spark, medium_dir, tmp_path):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(medium_dir, "documents")
    ]
    edge_cases = [
        "CC_BY cc-by-NC cc cc by",
        "all rights",
        "reserved",
        "ácc by",
        "cc\u00a0by",
        "all rights reserved2",
    ]
    rows += [
        *enumerate(
            [*edge_cases, NOTICES["lgpl"], prose(random.Random(0), 90_000) + " Cc\nBy"],
            5000,
        ),
        *EDGE_CASE_ROWS[:3],
    ]
    create_docs_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = {
        row.doc_id: row
        for row in queries.license_labels(spark, str(tmp_path)).collect()
    }
    assert {key: row[1:6] for key, row in actual.items()} == {
        key: reference_base_columns(text) for key, text in rows
    }
    assert all(row.score == bool(row.labels) for row in actual.values())
    assert (actual[5000].labels, actual[5006].labels) == ("cc-by,cc-by-nc", "gpl,lgpl")


def test_edge_case_rows_and_empty_table(spark):
    actual = with_licenses(
        create_docs_df(spark, EDGE_CASE_ROWS).withColumn("findings", F.lit(1))
    ).collect()
    assert [row.findings for row in actual] == [[]] * len(EDGE_CASE_ROWS)
    assert with_licenses(create_docs_df(spark, [])).collect() == []
