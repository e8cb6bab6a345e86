"""Tokenization and word shape features for the PII tagger.

A token is a run of letters and digits, or any other single visible character. Its shape encodes case, digits and
length but not the word itself, except for a few cue words. Its type combines the shape with whether the token is
adjacent to the previous one, with no whitespace between them.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from wardmill.llm import characters
from wardmill.llm.arrays import RollingHash, find_sorted
from wardmill.llm.crf import PackedSequences
from wardmill.llm.texts import Texts, Tokens

# Context words that precede or end PII, or that signal a likely false positive.
CUE_WORDS = {
    "honorific": "mr mrs ms miss dr prof herr frau mme monsieur madame sr sra señor señora",
    "person": "name named signed author patient customer attn",
    "secret": "token key apikey secret password passwd pwd bearer",
    "phone": "tel phone telephone fax mobile cell call",
    "identity": "ssn passport iban account",
    "street": "street road avenue lane drive boulevard ave rd blvd",
    "harmless": "version isbn commit sha checksum order section page",
}

# Punctuation marks that each have a dedicated shape.
PUNCTUATION_MARKS = "@.-_+():=\"'/,"

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_NOT_HEX = 8
_MARK = 16

_DIGIT_LENGTHS = (1, 2, 3, 4, 5, 6, 9, 13, 20)
_MIXED_LENGTHS = (1, 5, 16)

# Shapes as (family, variant) pairs. The first entry corresponds to ``crf.OUTSIDE``.
_SHAPES = [
    ("outside", None),
    *(("digits", length) for length in _DIGIT_LENGTHS),
    *(
        ("code", (alphabet, length))
        for alphabet in ("hex", "any")
        for length in _MIXED_LENGTHS
    ),
    *(("word", case) for case in ("lower", "title", "initial", "upper", "mixed")),
    *(("word", cue) for cue in CUE_WORDS),
    *(("mark", mark) for mark in (*PUNCTUATION_MARKS, "other")),
]
_SHAPE_IDS = {shape: shape_id for shape_id, shape in enumerate(_SHAPES)}


@dataclass(frozen=True)
class TokenizedTexts:
    """Token spans as code point offsets, and token types packed as one sequence per line."""

    tokens: Tokens
    lines: PackedSequences


def build_type_features() -> np.ndarray:
    """Build one feature row per token type, one-hot encoding its shape and its (family, adjacency) pair."""
    families = list(dict.fromkeys(family for family, _ in _SHAPES))
    features = np.zeros((2 * len(_SHAPES), len(_SHAPES) + 2 * len(families)))
    for shape_id, (family, _) in enumerate(_SHAPES):
        for is_adjacent in (0, 1):
            features[
                2 * shape_id + is_adjacent,
                [shape_id, len(_SHAPES) + 2 * families.index(family) + is_adjacent],
            ] = 1
    return features


def tokenize_with_shapes(code_points: Texts) -> TokenizedTexts:
    """Tokenize texts given as code points and group the token types by line."""
    flags = _character_flags().take(code_points.units)
    categories = np.minimum(flags, 1)
    mark_indices = np.flatnonzero(flags == _MARK)
    categories[mark_indices] = 2 + mark_indices % 2
    tokens = code_points.runs(categories)
    line_starts = np.union1d(
        tokens.offsets,
        np.searchsorted(tokens.starts, np.flatnonzero(code_points.units == ord("\n"))),
    )
    is_adjacent = tokens.starts == np.roll(tokens.ends, 1)
    is_adjacent[line_starts[:-1]] = False
    return TokenizedTexts(
        tokens,
        PackedSequences(
            2 * _compute_token_shapes(code_points, flags, tokens) + is_adjacent,
            line_starts,
        ),
    )


def _compute_token_shapes(
    code_points: Texts, flags: np.ndarray, tokens: Tokens
) -> np.ndarray:
    # Whitespace has no flags set, so it is safe to include in the preceding token's reduction.
    token_flags = np.bitwise_or.reduceat(flags, tokens.starts) if len(flags) else flags
    lengths = np.minimum(tokens.ends - tokens.starts, _DIGIT_LENGTHS[-1])
    shapes = _shape_table()[token_flags, flags[tokens.starts] >> 1 & 1, lengths]
    known_hashes, known_shapes = _known_tokens()
    match_indices = find_sorted(
        known_hashes, _hash_tokens(code_points, tokens.starts, tokens.ends)
    )
    return np.where(
        match_indices < len(known_hashes),
        known_shapes.take(match_indices, mode="clip"),
        shapes,
    )


def _hash_tokens(
    code_points: Texts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return RollingHash(characters.folded().take(code_points.units)).slices(starts, ends)


@cache
def _character_flags() -> np.ndarray:
    flags = np.full(characters.CODE_POINTS, _MARK, np.uint8)
    flags[characters.letters() | characters.marks()] = _LOWER | _NOT_HEX
    flags[characters.capitals()] = _UPPER | _NOT_HEX
    flags[list(b"abcdef")], flags[list(b"ABCDEF")], flags[list(b"0123456789")] = (
        _LOWER,
        _UPPER,
        _DIGIT,
    )
    flags[list(characters.WHITE_SPACE)] = 0
    return flags


def _classify_shape(token_flags: int, starts_upper: int, length: int) -> tuple:
    """Return the shape of a token, where ``token_flags`` is the bitwise OR of its character flags."""
    if token_flags & _MARK:
        return "mark", "other"
    if token_flags == _DIGIT:
        return "digits", max(bound for bound in _DIGIT_LENGTHS if bound <= length)
    if token_flags & _DIGIT:
        return "code", (
            "any" if token_flags & _NOT_HEX else "hex",
            max(bound for bound in _MIXED_LENGTHS if bound <= length),
        )
    if not token_flags & _UPPER:
        return "word", "lower"
    if not token_flags & _LOWER:
        return "word", "initial" if length == 1 else "upper"
    return "word", "title" if starts_upper else "mixed"


@cache
def _shape_table() -> np.ndarray:
    table = np.zeros((_MARK + 1, 2, _DIGIT_LENGTHS[-1] + 1), np.int64)
    for token_flags, starts_upper, length in np.ndindex(table.shape):
        table[token_flags, starts_upper, length] = _SHAPE_IDS[
            _classify_shape(token_flags, starts_upper, max(length, 1))
        ]
    return table


@cache
def _known_tokens() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the cue words and punctuation marks, and their corresponding shape ids."""
    shapes = {
        word: ("word", cue)
        for cue, words in CUE_WORDS.items()
        for word in words.split()
    }
    shapes |= {mark: ("mark", mark) for mark in PUNCTUATION_MARKS}
    code_points = Texts.of(list(shapes)).code_points()
    hashes = _hash_tokens(
        code_points, code_points.offsets[:-1], code_points.offsets[1:]
    )
    return (
        np.sort(hashes),
        np.array([_SHAPE_IDS[shape] for shape in shapes.values()])[np.argsort(hashes)],
    )
