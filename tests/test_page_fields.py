"""Tests for CSS selectors and text extraction on single pages. The HTML is synthetic and intentionally malformed."""

import time

import pyarrow as pa
import pytest

from wardmill.operators.page_fields import (
    attribute_field,
    extract_fields,
    joined_text_field,
    links_field,
    section_field,
    text_field,
)


@pytest.fixture
def check(spark):
    def assert_extracted_values(field, cases: dict):
        pages_df = spark.createDataFrame(
            pa.table({"case": range(len(cases)), "html": list(cases)})
        ).coalesce(1)
        actual = [
            row.value
            for row in sorted(extract_fields(pages_df, {"value": field}).collect())
        ]
        assert actual == list(cases.values())

    return assert_extracted_values


def test_text_nodes(check):
    cases = {
        "<P>a<br>b<!-- c -->d<script>'</p>'</script>e</P>f": "a|b|d|e",
        "<div><p>ends with <b>its parent</div>here": "ends with |its parent",
        "<p>1 < 2 &amp;&nbsp;&#177; x &am": "1 < 2 &\u00a0± x &am",
        "<p>kept</span>on<p>inner</p>outer</p>": "kept|on|inner|outer",
        "<p>cut <a href='x": "cut ",
        "<p>cut <!-- never <b>closed</b>": "cut ",
        "<p>a<![odd]>b&#" + "9" * 5000 + ";": "a|b\ufffd",
        "<p/>empty": "",
        None: None,
    }
    check(text_field("p", sep="|"), cases)


def test_selectors(check):
    page = "<a class='x y' href=/1>A</a><nav id=top><a class=xy href=2>B</a></nav><nav><a>C</a></nav>"
    expected = {
        "a.x.y": "A",
        "a[class='x y']": "A",
        "a[class*=x]": "A,B",
        "a[href^=/]": "A",
        "nav a": "B,C",
        "nav#top a[href]": "B",
        "nav:first a": "B",
        "b": "",
    }
    for selector, expected_text in expected.items():
        check(joined_text_field(selector), {page: expected_text})
    check(links_field("a"), {page: ["/1", "2"], "": []})
    check(attribute_field("a", "href"), {page: "/1", "<a>none</a><a href=later>": None})


@pytest.mark.parametrize("selector", ["", ".class", "ul > li", "a, b", "a:hover"])
def test_unsupported_selectors_raise(spark, selector):
    with pytest.raises(ValueError, match="Unsupported selector"):
        extract_fields(
            spark.sql("SELECT '' html"), {"value": joined_text_field(selector)}
        )


def test_section_field_extracts_from_heading_to_end_of_container(check):
    cases = {
        "<div><h3>Aim</h3>a<h3>Our RESULT</h3>b<h3>Note</h3>c</div>d": "b Note c",
        "<div><h3>Result</h3>opens the section</div>": "Result opens the section",
        "<div><h3>Aim</h3>result</div><div><h3>Result</h3>b</div>": None,
        "<h3>Result</h3>": "no section",
    }
    check(section_field("div", "h3", "result", default="no section"), cases)


def test_pathological_html_parses_in_linear_time(check):
    start = time.monotonic()
    check(
        text_field("p"),
        {
            "<p>x" + fragment * 50_000: "x"
            for fragment in ("<!--x>", "<a ", "<div></b>")
        },
    )
    check(text_field("p"), {"<p>" + "a < " * 300_000: "a < " * 300_000})
    assert time.monotonic() - start < 60
