"""Edge-case tests for column functions, with hand-computed expected values."""

from datetime import date, datetime
from math import inf, nan

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tests.compare import assert_same_rows
from wardmill.functions import dates, numbers, text, urls, vectors


@pytest.fixture
def check(spark):
    def assert_cases(func, cases):
        table = pa.table(
            {"case": range(len(cases)), "x": [value for value, _ in cases]}
        )
        df = spark.createDataFrame(
            table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        )
        assert_same_rows(
            df.select("case", func(F.col("x"))),
            enumerate(expected for _, expected in cases),
        )

    return assert_cases


def test_handles_unicode_whitespace(check):
    check(
        text.normalize_space, [("\u00a0a \n\u2003b\t", "a b"), (" ", ""), (None, None)]
    )
    check(
        text.strip_trailing_space,
        [(" a b\u00a0\n", " a b"), ("a" + " " * 200_000 + "b",) * 2],
    )
    check(text.word_count, [("a\u00a0b  c", 3), ("", 0)])


def test_strips_headings_in_list_order(check):
    def strip(column):
        return text.strip_headings(column, ["Aims", "Study design"], "##")

    check(
        strip,
        [
            ("Aims##To see##Study design##A##b", "To see A b"),
            ("aims##x Aims", "aims x Aims"),
        ],
    )


def test_strip_brackets(check):
    unclosed = "(" * 200_000
    check(
        text.strip_brackets,
        [("a (x) b (y) c", "a  c"), ("] a [\n] (", "] a  ("), (unclosed, unclosed)],
    )
    check(
        lambda column: text.strip_brackets(column, greedy=False),
        [("a (x) b [y] c", "a  b  c")],
    )


def test_sentence_splitting(check):
    check(
        text.sentences,
        [(" One. Two?\u00a0\n3.5 three! ", ["One.", "Two?", "3.5 three!"]), (" ", [])],
    )


def test_word_counting_and_tokenization(check):
    check(
        lambda column: text.count_words(column, ["good"]),
        [("GOOD goods égood2 ungood", 2), (None, None)],
    )
    check(lambda column: text.count_words(column, []), [("a, b", 0)])
    check(text.words, [("Été, 2x ночь", ["été", "x", "ночь"]), (None, [])])


def test_composite_key_is_null_if_any_part_is_null(check):
    check(
        lambda column: text.composite_key([column, F.lit(7)], "_"),
        [("01", "01_7"), (None, None)],
    )


def test_unwrap_translation(check):
    cases = [
        ("[{'t': \"it's fine\"}]", "it's fine"),
        ("[{'t': ''}]", ""),
        ("[{'t': 'a': b'}]", "a"),
        ("[]", None),
    ]
    check(text.unwrap_translation, cases)


def test_urls(check):
    check(
        lambda column: urls.rewrite_link(column, "https://x", {"/f/": "/a/"}),
        [("/f/1/f/", "https://x/a/1/a/")],
    )
    check(
        lambda column: urls.search_url("?q={q}&p={p}", q=column, p=F.lit(2)),
        [("é +&*", "?q=%C3%A9+%2B%26*&p=2")],
    )


def test_dates_are_parsed_strictly(check):
    invalid = [
        "29/02/2021",
        "1/02/2020",
        "01/02/20200",
        " 01/02/2020",
        "01/02/2020\n",
        "01/02/0000",
        "2020-02-01",
    ]
    cases = [
        ("29/02/2020", date(2020, 2, 29)),
        ("10/10/1582", date(1582, 10, 10)),
        *((s, None) for s in invalid),
    ]
    check(lambda column: dates.parse_date(column, "dd/MM/yyyy"), cases)


def test_packed_dates_match_python_dates(check):
    def try_make_date(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    parts = [
        (y, m, d)
        for y in (0, 1, 1900, 2020, 9999)
        for m in (*range(15), 99)
        for d in (0, 1, 28, 29, 30, 31, 32)
    ]
    cases = [(d * 10**6 + m * 10**4 + y, try_make_date(y, m, d)) for y, m, d in parts]
    check(
        dates.packed_date, [*cases, (None, None), (-1012020, None), (2**63 - 1, None)]
    )


def test_floor_time_ignores_dst_transitions(check):
    dst_gap = datetime(2021, 3, 28, 2, 30)
    pre_epoch = datetime(1969, 12, 31, 23, 59)
    cases = [
        (ts.replace(second=59, microsecond=999_999), ts) for ts in (dst_gap, pre_epoch)
    ]
    check(lambda column: dates.floor_time(column, "minute"), cases)


def test_parses_formatted_numbers(check):
    check(
        numbers.parse_decimal,
        [
            ("-1,204.50", -1204.5),
            ("N/A", None),
            (" 1", None),
            ("1e3", None),
            ("1.", None),
        ],
    )
    check(
        numbers.parse_integer,
        [("3,150,442,000", 3_150_442_000), ("1.0", None), ("9" * 19, None)],
    )


def test_scoring_rules(check):
    check(numbers.finite, [(1.5, 1.5), (nan, None), (-inf, None)])
    check(
        numbers.binarize, [(-1.0, 0), (0.0, 0), (0.1, 1), (inf, 1), (nan, 0), (None, 0)]
    )
    check(
        lambda column: numbers.band_score(column, 37, 39),
        [(37.0, 1), (39.0, 1), (39.1, -1), (nan, -1), (None, -1)],
    )
    check(lambda column: numbers.ratio(F.lit(3), column), [(2, 1.5), (0, None)])
    check(
        lambda column: numbers.label_by_last_digit(column, "abcdefghij"),
        [("2A9", "j"), ("1Z", None), ("", None)],
    )


def test_vectors(check):
    check(
        lambda column: vectors.softmax(column, 2),
        [([1000.0, 1000.0], [0.5, 0.5]), ([0.0, -1e308], [1.0, 0.0])],
    )
    check(vectors.argmax, [([1.0, 3.0, 3.0], 1), (None, None)])
    invalid = [None, [], [1.0], [1.0, None], [nan, 1.0], [-inf, 1.0], [1.0, 2.0, 3.0]]
    check(
        lambda column: vectors.is_finite_vector(column, 2),
        [([2.0, 1.0], True), *((vec, False) for vec in invalid)],
    )
    check(
        lambda column: F.array(*vectors.one_hot(column, 2, "slot_")),
        [(0, [1, 0]), (1, [0, 1]), (2, [0, 0])],
    )
