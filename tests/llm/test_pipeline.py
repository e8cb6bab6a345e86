import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.awkward import write_table
from tests.llm.corpus import prose
from wardmill.llm.queries import is_held_out, load_multilingual_vocabulary
from wardmill.sources.tables import read_table
from wardmill.sources.workspace import materialize

# This question and the email address below are synthetic test data.
QUESTION_TEMPLATE = "a train leaves the station with {} passengers and at each stop some of them get off again"


def write_corpus(folder, rows):
    documents = [
        (doc_id, text, lang, None, len(text) if text is not None else None)
        for doc_id, text, lang in rows
    ]
    write_table(str(folder / "documents.parquet"), "documents", documents)
    write_table(
        str(folder / "benchmark.parquet"),
        "benchmark",
        [(1, QUESTION_TEMPLATE.format(40))],
    )
    return str(folder)


def test_each_stage_drops_or_modifies_only_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [(doc_id, prose(rng, 300), "aa") for doc_id in [None, *range(60)]] + [
        (60, prose(rng, 80_000), None)
    ]
    pii_row = (61, f"{prose(rng, 300)} jo@example.org bado", "aa")
    other_language_row = (103, "совсем другой язык " * 9, None)
    whitespace_duplicate = (110, clean_rows[5][1].replace(" ", "  "), "aa")
    dropped_by_stage = {
        "language_id": [
            (100, None, "aa"),
            (101, "", None),
            (102, "1 2 3", "aa"),
            other_language_row,
        ],
        "simhash_near_dedup": [
            whitespace_duplicate,
            (111, clean_rows[-1][1] + " bado", None),
            clean_rows[9],
        ],
        "benchmark_decontamination": [
            (120, f"{prose(rng, 900)} {QUESTION_TEMPLATE.format(75)}", "aa")
        ],
        "pii_masking": [],
    }
    rows = [
        *clean_rows,
        pii_row,
        *(row for stage_rows in dropped_by_stage.values() for row in stage_rows),
    ]
    data_dir = write_corpus(tmp_path, rows)

    conflicting_columns = (
        "rejected",
        "score",
        "simhash",
        "id_hash",
        "_own_1",
        "contaminated",
        "masked",
        "token_ids",
        "decoded",
    )
    docs = read_table(spark, data_dir, "documents").withColumns(
        {name: is_held_out() for name in conflicting_columns}
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        for row in dropped_by_stage[name]:
            rows.remove(row)
        assert docs.dtypes == input_dtypes
        assert sorted(str(row.doc_id) for row in docs.collect()) == sorted(
            str(doc_id) for doc_id, _, _ in rows
        )
    assert docs.filter(F.col("n_chars") != F.length("text")).count() == 0

    tokens = load_multilingual_vocabulary().tokens
    expected = {
        doc_id: text.replace("jo@example.org", "[EMAIL]") for doc_id, text, _ in rows
    }
    for result in (
        corpus_pipeline.encode_tokens(spark, docs, data_dir),
        corpus_pipeline.run(spark, data_dir),
    ):
        actual = result.filter("round_trip").collect()
        assert {
            row.doc_id: b"".join(tokens[token] for token in row.token_ids).decode()
            for row in actual
        } == expected


def test_empty_tables(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
