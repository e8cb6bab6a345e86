"""Declare the fields of a page layout, then extract them all in one pass.

extract_fields(pages, {"title": text_field("h1"), "links": links_field("a[href^=/]")})
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmill.functions.text import replace
from wardmill.operators.html import ExtractionRule, extract

# Delimits the text nodes of an element, so that later steps can tell where headings end.
NODE_SEPARATOR = "##"


@dataclass(frozen=True)
class Field:
    """The extraction rules for a page field, and the function that builds its value from their matches."""

    picks: tuple[ExtractionRule, ...]
    finish: Callable[..., Column]

    def then(self, transform: Callable[[Column], Column]) -> "Field":
        """Return a new field that applies ``transform`` to this field's value."""
        return Field(self.picks, lambda *matches: transform(self.finish(*matches)))


def extract_fields(
    pages: DataFrame, fields: Mapping[str, Field], html: str = "html"
) -> DataFrame:
    """Replace the ``html`` column with the extracted fields. All other columns pass through, so prune them first."""
    rules = dict.fromkeys(rule for field in fields.values() for rule in field.picks)
    aliases = {rule: f"_pick_{index}" for index, rule in enumerate(rules)}
    extracted = extract(pages, {name: rule for rule, name in aliases.items()}, html)
    field_columns = [
        field.finish(*(F.col(aliases[rule]) for rule in field.picks)).alias(name)
        for name, field in fields.items()
    ]
    return extracted.select(*pages.drop(html).columns, *field_columns)


def _first_text(matches: Column, sep: str) -> Column:
    return F.array_join(F.get(matches, 0), sep)


def _all_texts(matches: Column) -> Column:
    return F.transform(matches, lambda nodes: F.array_join(nodes, ""))


def text_field(*selectors: str, sep: str = "", default: str | None = None) -> Field:
    """Extract the text nodes, joined by ``sep``, of the first match of the first selector that matches."""
    rules = tuple(
        ExtractionRule(selector.removesuffix(":first") + ":first")
        for selector in selectors
    )
    return Field(
        rules,
        lambda *matches: F.coalesce(
            *(_first_text(match, sep) for match in matches), F.lit(default)
        ),
    )


def joined_text_field(selector: str, sep: str = ",") -> Field:
    """Extract the text of all matches joined by ``sep``, or an empty string if nothing matches."""
    return Field(
        (ExtractionRule(selector),),
        lambda matches: F.array_join(_all_texts(matches), sep),
    )


def attribute_field(selector: str, attribute: str) -> Field:
    """Extract an attribute of the first match, or null if there is no match or it lacks the attribute."""
    return Field(
        (ExtractionRule(selector, attribute),),
        lambda matches: F.get(F.get(matches, 0), 0),
    )


def links_field(selector: str = "a", pattern: str | None = None) -> Field:
    """Extract each match's ``href`` in document order, keeping duplicates. ``pattern`` is an optional regex filter."""
    links = Field((ExtractionRule(selector, "href"),), F.flatten)
    return (
        links.then(lambda hrefs: F.filter(hrefs, lambda href: href.rlike(pattern)))
        if pattern
        else links
    )


def heading_line_field(selector: str, line_index: int) -> Field:
    """Extract one line of a heading block by its zero-based index."""
    delimited = text_field(selector, sep=NODE_SEPARATOR)
    return delimited.then(
        lambda text: replace(F.get(F.split(text, "\n"), line_index), NODE_SEPARATOR)
    )


def section_field(
    container: str, heading: str, keyword: str, default: str | None = None
) -> Field:
    """Extract all text in the first ``container`` after its first ``heading`` containing ``keyword``.

    If that heading's text occurs again as a separate node, the last occurrence is used; if it is the
    container's first or last node, the whole text is returned. The value is ``default`` if no container
    matches, and null if no heading matches.
    """

    def extract_section(containers: Column, headings: Column) -> Column:
        title = F.get(
            F.filter(
                _all_texts(headings), lambda text: text.rlike(rf"(?i)\Q{keyword}\E")
            ),
            0,
        )
        delimiter = F.concat(F.lit(NODE_SEPARATOR), title, F.lit(NODE_SEPARATOR))
        section = F.call_function(
            "substring_index",
            _first_text(containers, NODE_SEPARATOR),
            delimiter,
            F.lit(-1),
        )
        return F.when(F.size(containers) == 0, F.lit(default)).otherwise(
            replace(section, NODE_SEPARATOR, " ")
        )

    return Field(
        (
            ExtractionRule(f"{container}:first"),
            ExtractionRule(f"{container}:first {heading}"),
        ),
        extract_section,
    )
