"""Extract elements from stored HTML pages using CSS selectors.

Python parses each page only once, with the standard library's lenient parser, and returns the requested
raw text nodes and attributes. Concatenation, splitting and cleaning are left to Spark.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from wardmill.operators.sizing import repartition_small_scan
from wardmill.sources.workspace import ship_package

# HTML void elements, which have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_MARKUP_START = re.compile(r"<[A-Za-z/!?]")

# Numeric entities far outside the Unicode range. The longest exceed Python's string-to-int conversion limit.
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{100,};?")

_CONDITION = re.compile(
    r"""\.(\*?[\w-]+)|#([\w-]+)|\[([\w-]+)(?:([*^]?=)["']?([^\]"']*)["']?)?\]"""
)
_STEP = re.compile(
    rf"\s*(?P<tag>[\w-]+)(?P<conditions>(?:{_CONDITION.pattern})*)(?P<first>:first)?"
)
_COMPARISONS = {
    "": lambda actual, expected: True,
    "=": lambda actual, expected: actual == expected,
    "*=": lambda actual, expected: expected in actual,
    "^=": lambda actual, expected: actual.startswith(expected),
    "word": lambda actual, expected: expected in actual.split(),
    "ending": lambda actual, expected: any(
        word.endswith(expected) for word in actual.split()
    ),
}


@dataclass(frozen=True)
class ExtractionRule:
    """Specifies what to extract from matching elements: their text nodes, or ``attribute`` if it is set.

    A selector is a tag followed by any of ``.class``, ``#id``, ``[name]``, ``[name=v]``, ``[name*=v]``
    and ``[name^=v]``; ``.*suffix`` matches any class with that suffix. ``:first`` keeps only the first match on
    the page, and a space is the descendant combinator.
    """

    selector: str
    attribute: str | None = None


@dataclass(frozen=True)
class _SelectorStep:
    """One compound selector of the rule named ``pick``. Ancestors must match the ``depth`` preceding steps."""

    pick: str
    depth: int
    conditions: tuple[tuple[str, str, str], ...]
    only_first: bool
    is_last: bool
    attribute: str | None

    def accepts(self, attributes: dict[str, str | None]) -> bool:
        for name, operator, expected in self.conditions:
            if name not in attributes or not _COMPARISONS[operator](
                attributes[name] or "", expected
            ):
                return False
        return True


def _parse_condition(
    css_class: str, css_id: str, attribute: str, operator: str, value: str
) -> tuple[str, str, str]:
    if css_class:
        return (
            "class",
            "ending" if css_class.startswith("*") else "word",
            css_class.removeprefix("*"),
        )
    return ("id", "=", css_id) if css_id else (attribute.lower(), operator, value)


def _index_steps_by_tag(
    rules: Mapping[str, ExtractionRule],
) -> dict[str, list[_SelectorStep]]:
    steps = defaultdict(list)
    for name, rule in rules.items():
        parts = list(_STEP.finditer(rule.selector))
        if not parts or "".join(part[0] for part in parts) != rule.selector:
            raise ValueError(f"Unsupported selector: {rule.selector!r}")
        for depth, part in enumerate(parts):
            conditions = tuple(
                _parse_condition(*groups)
                for groups in _CONDITION.findall(part["conditions"])
            )
            step = _SelectorStep(
                name,
                depth,
                conditions,
                bool(part["first"]),
                part is parts[-1],
                rule.attribute,
            )
            steps[part["tag"].lower()].append(step)
    return dict(steps)


class _MatchCollector(HTMLParser):
    """Collects selector matches for one page. An end tag also closes any unclosed descendants."""

    def __init__(self, steps: dict[str, list[_SelectorStep]]):
        super().__init__()
        self.matches: dict[str, list[list[str]]] = defaultdict(list)
        self._steps = steps
        # Stack of open elements: (tag, matched steps, number of matches collecting text before it opened).
        self._elements: list[tuple[str, list[_SelectorStep], int]] = []
        self._open_tags: dict[str, int] = defaultdict(int)
        # Open element count per (rule name, depth). Keys remain after a match closes, which ``:first`` relies on.
        self._open_steps: Counter = Counter()
        self._collecting: list[list[str]] = []
        self._text: list[str] = []

    def handle_starttag(self, tag, attrs):
        self._end_text_node()
        n_outer_matches = len(self._collecting)
        matched_steps = (
            self._begin_matches(tag, dict(attrs)) if tag in self._steps else []
        )
        self._elements.append((tag, matched_steps, n_outer_matches))
        self._open_tags[tag] += 1
        if tag in VOID_TAGS:
            self.handle_endtag(tag)

    def _begin_matches(
        self, tag: str, attributes: dict[str, str | None]
    ) -> list[_SelectorStep]:
        matched_steps = [
            step
            for step in self._steps[tag]
            if self._is_due(step) and step.accepts(attributes)
        ]
        for step in matched_steps:
            self._open_steps[step.pick, step.depth] += 1
            if step.is_last:
                match = (
                    [attributes[step.attribute] or ""]
                    if step.attribute in attributes
                    else []
                )
                self.matches[step.pick].append(match)
                if step.attribute is None:
                    self._collecting.append(match)
        return matched_steps

    def _is_due(self, step: _SelectorStep) -> bool:
        if step.only_first and (step.pick, step.depth) in self._open_steps:
            return False
        return step.depth == 0 or self._open_steps[step.pick, step.depth - 1] > 0

    def handle_endtag(self, tag):
        self._end_text_node()
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag, matched_steps, n_outer_matches = self._elements.pop()
            self._open_tags[closed_tag] -= 1
            del self._collecting[n_outer_matches:]
            for step in matched_steps:
                self._open_steps[step.pick, step.depth] -= 1

    def handle_data(self, data):
        if self._collecting and self.cdata_elem not in ("script", "style"):
            self._text.append(data)

    def _end_text_node(self):
        """Flush buffered text as one node at a markup boundary, since the parser may deliver it in chunks."""
        if self._text:
            node = "".join(self._text)
            self._text.clear()
            for nodes in self._collecting:
                nodes.append(node)

    def close(self):
        """Finish parsing. As in a browser, an unterminated tag or comment consumes the rest of the page."""
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self._end_text_node()

    def handle_comment(self, data):
        self._end_text_node()

    handle_decl = handle_pi = unknown_decl = handle_comment

    def updatepos(self, i, j):
        """Skip the base class's line number tracking, which is unused here."""
        return j

    def parse_marked_section(self, i, report=1):
        """Treat an unknown ``<![...`` as a comment, as browsers do, instead of raising like the base class."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)


def _collect_matches(
    page: str | None, steps: dict[str, list[_SelectorStep]]
) -> dict[str, list[list[str]]]:
    collector = _MatchCollector(steps)
    collector.feed(_OVERLONG_ENTITY.sub("\ufffd", page or ""))
    collector.close()
    return collector.matches


def extract(
    df: DataFrame, rules: Mapping[str, ExtractionRule], html_col: str = "html"
) -> DataFrame:
    """Replace ``html_col`` with one column per rule, parsing each page once. Supports streaming DataFrames.

    Each new column is an array of matches in document order. Each match is an array of its text nodes (entities
    decoded; comments, scripts and styles excluded) or its attribute value. Nulls are treated as empty pages.
    """
    steps = _index_steps_by_tag(rules)
    rule_names = list(rules)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed_pages = [
                _collect_matches(page.as_py(), steps) for page in batch.column(html_col)
            ]
            for name in rule_names:
                matches = pa.array(
                    [page[name] for page in parsed_pages],
                    pa.list_(pa.list_(pa.string())),
                )
                batch = batch.append_column(name, matches)
            yield batch.drop_columns(html_col)

    ship_package(df.sparkSession)
    fields = [
        StructField(name, ArrayType(ArrayType(StringType()))) for name in rule_names
    ]
    return repartition_small_scan(df).mapInArrow(
        parse_batches, StructType(df.drop(html_col).schema.fields + fields)
    )
