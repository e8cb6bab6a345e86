"""Tokenize texts as templates, in which numbers, names and units become typed slots."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

from wardmill.llm import characters
from wardmill.llm.arrays import RollingHash, find_sorted, is_run_start, mix64
from wardmill.llm.texts import Texts, Tokens

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""

# Units of length, mass, volume, time, currency and more. Each also matches with a plural "s".
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard mile acre hectare mph kph
    mg g kg milligram gram kilogram kilo ton tonne ounce oz pound lb
    ml l milliliter liter millilitre litre cup pint quart gallon
    second sec minute min hour hr h day week month year
    cent dollar euro yen rupee peso franc usd eur gbp
    percent degree watt kw volt joule calorie byte kb mb gb
"""

# Unicode blocks of scripts written without spaces: Thai, kana and Han. Each character is treated as a word.
_UNSPACED_BLOCKS = (
    (0x0E00, 0x0E80),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x32400),
)

_LETTER, _DIGIT, _UNSPACED = 1, 2, 3

# Characters that end a line or sentence.
_SENTENCE_TERMINATORS = "\n\v\f\r\x85\u2028\u2029.!?…。．｡！？؟۔।॥"


@dataclass(frozen=True)
class Tokenization:
    """Tokenized texts. Token ``i`` has a kind and a hash of the words from ``bounds[i]`` to ``bounds[i + 1]``.

    ``breaks`` marks whether a line or sentence boundary precedes each word, with one extra entry for the end of
    the last word.
    """

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    breaks: np.ndarray

    @property
    def canonical(self) -> np.ndarray:
        """The token values, with each slot replaced by a placeholder for its type."""
        return np.where(
            self.kinds == LITERAL,
            self.values,
            mix64(np.arange(4, dtype=np.uint64))[self.kinds],
        )


def readings(texts: Texts) -> tuple[Tokenization, Tokenization]:
    """Return the literal and template tokenizations of the texts. Token values ignore case and punctuation.

    A number is a run of digits with optional internal periods and commas, or a number word. A unit is a unit word
    directly after a number. A name is any other word whose first character is uppercase and whose last is not.
    This also matches the first word of a sentence, but needs no name list and tokenizes a passage the same way in
    any context. Words of the same kind separated by one character share a slot, as in "New York" or "twenty-five".
    """
    chunk_offsets, *columns = zip(*_iter_word_chunks(texts))
    offsets = sum(chunk_offsets)
    word_hashes, kinds, is_separated, breaks = map(np.concatenate, columns)
    breaks = np.append(breaks, True)
    breaks[offsets] = True
    after_number = np.setdiff1d(np.flatnonzero(kinds == NUMBER) + 1, offsets)
    kinds[
        after_number[_is_in_word_list(word_hashes[after_number], UNIT_WORDS, "s")]
    ] = UNIT

    is_token_start = np.append(
        (kinds == LITERAL) | is_run_start(kinds) | is_separated, True
    )
    is_token_start[offsets] = True
    bounds = np.flatnonzero(is_token_start)
    token_hashes = RollingHash(word_hashes).slices(bounds[:-1], bounds[1:])
    return (
        Tokenization(
            word_hashes,
            np.full_like(kinds, LITERAL),
            np.arange(len(word_hashes) + 1),
            offsets,
            breaks,
        ),
        Tokenization(
            token_hashes,
            kinds[bounds[:-1]],
            bounds,
            np.searchsorted(bounds, offsets),
            breaks,
        ),
    )


def _iter_word_chunks(texts: Texts) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each chunk's per-text word offsets, word hashes, context-independent word kinds and two gap masks.

    The masks mark whether the gap before a word is not exactly one character long, and whether it contains a line
    or sentence boundary.
    """
    last_end, pending_break = 0, False
    for chunk in texts.parts():
        code_points = chunk.code_points()
        tokens, word_hashes = _tokenize_and_hash(code_points)
        first = code_points.units[tokens.starts]
        last = code_points.units[tokens.ends - 1]
        kinds = np.where(
            characters.capitals()[first] & ~characters.capitals()[last],
            np.uint8(NAME),
            np.uint8(LITERAL),
        )
        kinds[
            characters.numbers()[first] | _is_in_word_list(word_hashes, NUMBER_WORDS)
        ] = NUMBER
        ends = np.append(last_end, tokens.ends)
        breaks = np.append(pending_break, np.zeros(len(word_hashes), bool))
        breaks[
            np.searchsorted(tokens.starts, _find_sentence_boundaries(code_points.units))
        ] = True
        yield tokens.offsets, word_hashes, kinds, tokens.starts != ends[
            :-1
        ] + 1, breaks[:-1]
        last_end = ends[-1] - len(code_points.units)
        pending_break = breaks[-1]


def _find_sentence_boundaries(code_points: np.ndarray) -> np.ndarray:
    """Return line and sentence end positions, ignoring periods directly before a letter or digit ("3.5", "a.com")."""
    positions = np.flatnonzero(_terminator_mask().take(code_points))
    next_classes = _character_classes()[code_points.take(positions + 1, mode="clip")]
    return positions[
        (code_points[positions] != ord(".")) | ~np.isin(next_classes, [_LETTER, _DIGIT])
    ]


@cache
def _terminator_mask() -> np.ndarray:
    is_terminator = np.zeros(characters.CODE_POINTS, bool)
    is_terminator[list(map(ord, _SENTENCE_TERMINATORS))] = True
    return is_terminator


@cache
def _character_classes() -> np.ndarray:
    classes = np.zeros(characters.CODE_POINTS, np.uint8)
    classes[characters.letters() | characters.marks()] = _LETTER
    for start, end in _UNSPACED_BLOCKS:
        classes[start:end] *= _UNSPACED
    classes[characters.numbers()] = _DIGIT
    return classes


def _tokenize_and_hash(code_points: Texts) -> tuple[Tokens, np.ndarray]:
    classes = _character_classes().take(code_points.units)
    unspaced = np.flatnonzero(classes == _UNSPACED)
    classes[unspaced] = _UNSPACED + unspaced % 2
    between_digits = (
        np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
    )
    between_digits = np.setdiff1d(
        between_digits, np.append(code_points.offsets, code_points.offsets - 1)
    )
    classes[
        between_digits[np.isin(code_points.units[between_digits], [ord("."), ord(",")])]
    ] = _DIGIT
    tokens = code_points.runs(classes)
    return tokens, mix64(
        RollingHash(characters.folded().take(code_points.units)).slices(
            tokens.starts, tokens.ends
        )
    )


@cache
def _sorted_hashes(listed: str, ending: str) -> np.ndarray:
    forms = [form for word in listed.split() for form in (word, word + ending)]
    return np.unique(_tokenize_and_hash(Texts.of(forms).code_points())[1])


def _is_in_word_list(
    word_hashes: np.ndarray, listed: str, ending: str = ""
) -> np.ndarray:
    vocab_hashes = _sorted_hashes(listed, ending)
    return find_sorted(vocab_hashes, word_hashes) < len(vocab_hashes)
