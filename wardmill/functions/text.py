"""Text cleaning, tokenization and counting. Whitespace follows Unicode, so it includes non-breaking spaces."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardmill.functions.columns import ColumnOrName, as_column

_LETTERS = r"\p{L}\p{M}"
_SPACE = r"\p{IsWhite_Space}"
# The lookbehind allows one match attempt per whitespace run, so long runs are matched in linear time.
_TRAILING_SPACE = rf"(?<!{_SPACE}){_SPACE}++\z"


def non_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.when(as_column(text) != "", as_column(text))


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def replace(text: ColumnOrName, old: str, new: str = "") -> Column:
    """Replace every occurrence of a literal string."""
    return F.replace(text, F.lit(old), F.lit(new))


def composite_key(columns: Sequence[ColumnOrName], sep: str = "") -> Column:
    """Concatenate columns as strings with ``sep``. Unlike ``concat_ws``, return null if any value is null."""
    first, *rest = (as_column(column).cast("string") for column in columns)
    return F.concat(first, *(part for column in rest for part in (F.lit(sep), column)))


def normalize_space(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"{_SPACE}+", " "))


def strip_trailing_space(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, _TRAILING_SPACE, "")


def word_count(text: ColumnOrName) -> Column:
    """Count whitespace-delimited tokens."""
    return F.regexp_count(text, F.lit(f"[^{_SPACE}]+"))


def strip_headings(
    delimited_text: ColumnOrName, headings: Sequence[str], delimiter: str
) -> Column:
    """Remove each heading followed by ``delimiter``, in list order, then replace remaining delimiters with spaces."""
    for heading in headings:
        delimited_text = replace(delimited_text, heading + delimiter)
    return replace(delimited_text, delimiter, " ")


def strip_brackets(text: ColumnOrName, greedy: bool = True) -> Column:
    """Remove text in square brackets, then text in parentheses.

    With ``greedy``, remove everything from the first opening bracket to the last closing one, including any text
    between groups. Otherwise, remove each innermost group separately.
    """
    for opening, closing in ((r"\[", r"\]"), (r"\(", r"\)")):
        if greedy:
            text = F.regexp_replace(
                text, rf"(?s)\A([^{opening}]*+){opening}.*{closing}", "$1"
            )
        else:
            text = F.regexp_replace(
                text, f"{opening}[^{opening}{closing}]*+{closing}", ""
            )
    return text


def sentences(text: ColumnOrName) -> Column:
    """Split text into trimmed sentences on whitespace that follows ``.``, ``!`` or ``?``."""
    trimmed = F.regexp_replace(text, rf"\A{_SPACE}+|{_TRAILING_SPACE}", "")
    return F.array_remove(F.split(trimmed, f"(?<=[.!?]){_SPACE}+"), "")


def filter_containing(strings: ColumnOrName, term: ColumnOrName) -> Column:
    """Filter an array to the strings that contain the literal substring ``term``, ignoring case."""
    return F.filter(strings, lambda element: F.lower(element).contains(F.lower(term)))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase sequences of Unicode letters. Null input yields an empty array."""
    return F.regexp_extract_all(
        F.lower(empty_if_null(text)), F.lit(f"[{_LETTERS}]+"), 0
    )


def split_keeping_separators(text: ColumnOrName) -> Column:
    """Split text into words and separators that concatenate back to the input. Each Han character is one word."""
    return F.regexp_extract_all(
        text, F.lit(rf"\p{{IsHan}}|[{_LETTERS}&&\P{{IsHan}}]+|[^{_LETTERS}]+"), 0
    )


def count_words(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Count case-insensitive whole-word matches of ``keywords``. A word is a maximal run of ASCII letters."""
    alternatives = "|".join(map(re.escape, keywords)) or "(?!)"
    return F.regexp_count(text, F.lit(f"(?i)(?<![a-z])(?:{alternatives})(?![a-z])"))


def unwrap_translation(printed: ColumnOrName) -> Column:
    """Extract the text from stringified translator output, ``[{'key': 'text'}]``. Other formats yield null."""
    parts = F.split(F.btrim(printed, F.lit("[]{}")), "': ")
    return F.btrim(F.get(parts, 1), F.lit("'\""))
