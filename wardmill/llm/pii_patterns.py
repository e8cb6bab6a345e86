"""Regex patterns and validation for the PII kinds that rules alone can detect reliably.

Each pattern consumes the whole character run even when a candidate fails, which keeps matching linear on any input.
"""

import re
from collections.abc import Iterator

_DIGIT = re.compile("[0-9]")

_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": re.compile(r"[0-9][0-9]*+(?P<rest>(?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9](?P<rest>(?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+[0-9](?P<rest>[ ().0-9-]+[0-9])"),
}

PATTERN_KINDS = tuple(_PATTERNS)


def is_valid(kind: str, candidate: str) -> bool:
    """Return whether a candidate passes validation for its PII kind. Kinds without a validation rule always pass."""
    if kind == "ip":
        octets = [part.lstrip("0") for part in candidate.split(".")]
        return (
            candidate.count(":") > 1
            or len(octets) == 4
            and all((len(part), part) <= (3, "255") for part in octets)
        )
    if kind == "phone":
        return 9 <= len(_DIGIT.findall(candidate)) <= 15
    if kind == "card":
        digits = [int(digit) for digit in reversed(_DIGIT.findall(candidate))]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return True


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for the valid leftmost matches of each kind. Invalid matches are not rescanned."""
    has_digit = _DIGIT.search(text)
    for kind, pattern in _PATTERNS.items():
        if "@" in text if kind == "email" else has_digit:
            for match in pattern.finditer(text):
                if match["rest"] and is_valid(kind, match[0]):
                    yield kind, *match.span()
