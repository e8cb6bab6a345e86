import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, prose, read_table_rows
from wardmill.llm import decontamination, queries, templates
from wardmill.llm.texts import Texts

# Synthetic benchmark questions.
QUESTION_TEMPLATE = "{0} bought {3} {5} of flour and gave {4} {5} of it to {1}, so how much flour is left for {2} to bake with?"
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format("Tom", "Mary", "Tom", 12, 5, "kilograms")),
    (2, "which planet of our solar system has the longest day"),
    (3, "Add up 4 8 15 16 23 42 7 9 11 13 17 19 21 25"),
    (4, "too short to tell"),
    (5, "太阳系中哪一颗行星的自转周期最长呢"),
    (6, None),
    (7, ""),
    (None, "an item without an id is still an item that must not leak into training"),
    (8, "which planet of our solar system has the longest day"),
]

FILLER = prose(random.Random(0), 80_000)
CONTAMINATED_CASES = {
    1: (f"{FILLER} {BENCHMARK_ITEMS[0][1]}", 1, False),
    2: (BENCHMARK_ITEMS[0][1].upper().replace(" ", " \n| "), 1, False),
    3: (
        "see: "
        + QUESTION_TEMPLATE.format(
            "Zoë", "Li Na", "Zoë", "1,250.5", "twenty-five", "pounds"
        ),
        1,
        True,
    ),
    4: (
        "so, Which planet of our solar system has the longest day? nobody knew",
        2,
        False,
    ),
    5: (BENCHMARK_ITEMS[2][1], 3, False),
    6: ("问：太阳系中哪一颗行星的自转周期最长呢？", 5, False),
    7: (BENCHMARK_ITEMS[7][1], None, False),
    8: ("too short to tell", 4, False),
}
CLEAN_ROWS = [
    (
        20,
        QUESTION_TEMPLATE.format("Ann", "Ann", "Bob", 12, 5, "grams").replace(
            "5 grams", "5 miles"
        ),
    ),
    (21, "Add up " + " ".join(map(str, range(100, 130)))),
    (22, "the list is too short to tell us much"),
    (23, "which planet of our solar"),
    (24, "system has the longest day"),
    (25, FILLER),
    *EDGE_CASE_ROWS,
]
ROWS = [
    *((doc_id, text) for doc_id, (text, _, _) in CONTAMINATED_CASES.items()),
    *CLEAN_ROWS,
]


def test_slots_are_classified_as_number_name_or_unit():
    _, template_tokens = templates.readings(
        Texts.of(
            ["Ann Lee ran 3.5 km, I think, in two hundred hours 7", "miles OK", ""]
        )
    )
    assert "".join("-#NU"[kind] for kind in template_tokens.kinds) == "N-#U---#U#--"
    assert template_tokens.offsets.tolist() == [0, 10, 12, 12]


@pytest.mark.parametrize("filter_words", [decontamination.MAX_FILTER_WORDS, 1])
def test_detects_contamination_even_with_saturated_filter(
    spark, as_if_large, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    result_rows = decontamination.with_contamination(
        create_docs_df(spark, ROWS), create_docs_df(spark, BENCHMARK_ITEMS, "item_id")
    ).collect()
    assert Counter(row.doc_id for row in result_rows) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    matches = {
        row.doc_id: (row.item_id, row.reparameterised)
        for row in result_rows
        if row.contaminated
    }
    assert matches == {doc_id: case[1:] for doc_id, case in CONTAMINATED_CASES.items()}
    assert [
        (row.first_word, row.n_words) for row in result_rows if row.doc_id == 1
    ] == [(80_000, 25)]


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    rows = [*ROWS, (None, CONTAMINATED_CASES[3][0]), (20, CONTAMINATED_CASES[4][0])]
    docs_df = create_docs_df(spark, rows).withColumns(
        {"contaminated": F.lit(True), "id_hash": F.lit(0)}
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, create_docs_df(spark, BENCHMARK_ITEMS, "item_id")
    )
    assert Counter(map(tuple, clean_df.collect())) == Counter(
        (*row, True, 0) for row in CLEAN_ROWS
    )


def test_items_sharing_a_template_match_on_their_own_slot_patterns(spark, as_if_large):
    items = [
        BENCHMARK_ITEMS[0],
        (9, QUESTION_TEMPLATE.format("Ann", "Bob", "Carl", 20, 8, "grams")),
        (9, QUESTION_TEMPLATE.format("Bob", "Carl", "Ann", 8, 20, "tons")),
        (10, QUESTION_TEMPLATE.format("Kim", "Lou", "Pat", 9, 4, "cups")),
    ]
    rows = [
        (1, QUESTION_TEMPLATE.format("Zoe", "Max", "Eve", 7, 3, "pounds")),
        (2, QUESTION_TEMPLATE.format("Zoe", "Max", "Zoe", 7, 3, "pounds")),
        (3, QUESTION_TEMPLATE.format("Zoe", "Max", "Max", 7, 3, "pounds")),
    ]
    result_rows = decontamination.with_contamination(
        create_docs_df(spark, rows), create_docs_df(spark, items, "item_id")
    ).collect()
    assert {row.doc_id: (row.n_items, row.item_id) for row in result_rows} == {
        1: (2, 9),
        2: (1, 1),
        3: (0, None),
    }


def test_shared_passage_matches_every_item_containing_it(spark):
    rng = random.Random(1)
    shared_prefix = prose(rng, 20)
    items = [(item_id, f"{shared_prefix} {prose(rng, 10)}") for item_id in range(5)]
    rows = [(1, shared_prefix), (2, items[3][1])]
    result_rows = decontamination.with_contamination(
        create_docs_df(spark, rows), create_docs_df(spark, items, "item_id")
    ).collect()
    assert {
        row.doc_id: (row.n_items, row.item_id, row.n_words) for row in result_rows
    } == {1: (5, 0, 20), 2: (5, 3, 30)}


def test_short_items_match_whole_lines_or_sentences_and_length_includes_all_slot_words(
    spark,
):
    items = [
        (1, "How far is New York from Los Angeles?"),
        (2, "Who wrote Hamlet?"),
        (3, "Name it. Be brief."),
    ]
    expected = {
        "and so: How far is Rome from Paris? she asked": (1, True),
        "a quiz\nwho wrote HAMLET\nthe end": (2, False),
        'It was late. "Who wrote Hamlet?" Nobody knew.': (2, False),
        "Look! Name it. Be brief. Go on.": (3, False),
        "Who wrote Emma?": (None, None),
        "the man who wrote Hamlet.": (None, None),
        "Who wrote Hamlet down?": (None, None),
        "Who wrote hamlet.txt": (None, None),
    }
    docs_df = create_docs_df(spark, list(enumerate(expected)))
    result_rows = (
        decontamination.with_contamination(
            docs_df, create_docs_df(spark, items, "item_id")
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.item_id, row.reparameterised) for row in result_rows] == list(
        expected.values()
    )


@pytest.mark.parametrize("size", [1, 2, 5, 100])
def test_sentence_boundaries_are_independent_of_slice_size(monkeypatch, size):
    monkeypatch.setattr("wardmill.llm.texts.SLICE_BYTES", size)
    words, _ = templates.readings(Texts.of(["a b.  - c 3.5, d \n e"]))
    assert words.breaks.nonzero()[0].tolist() == [0, 2, 5, 6]


def test_query_flags_documents_with_13_gram_overlap(spark, medium_dir):
    def extract_word_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_word_ngrams(row["text"])
            for row in read_table_rows(medium_dir, "benchmark")
        )
    )
    documents = read_table_rows(medium_dir, "documents")
    expected = {
        row["doc_id"]: not benchmark_ngrams.isdisjoint(extract_word_ngrams(row["text"]))
        for row in documents
    }
    result_df = queries.benchmark_contamination(spark, medium_dir).select(
        "doc_id", "contaminated"
    )
    assert any(expected.values()) and dict(result_df.collect()) == expected


def test_empty_tables(spark):
    empty_benchmark_df = create_docs_df(spark, [], "item_id")
    assert decontamination.drop_contaminated(
        create_docs_df(spark, EDGE_CASE_ROWS), empty_benchmark_df
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        decontamination.with_contamination(
            create_docs_df(spark, []), create_docs_df(spark, BENCHMARK_ITEMS, "item_id")
        ).collect()
        == []
    )
