"""Vectorized, regex-free pre-tokenization for byte-pair encoding.

The resulting pieces are identical to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A small finite-state machine reads one character class per code point and marks piece boundaries. Each class defines
a state transition function, and function composition is associative, so the states for a whole batch are computed
with a parallel prefix scan (Ladner and Fischer 1980) in a logarithmic number of array operations.
"""

from collections.abc import Iterator
from enum import IntEnum
from functools import cache

import numpy as np

from wardmill.llm import characters
from wardmill.llm.texts import Texts

# Contraction suffixes that can follow an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class CharClass(IntEnum):
    """Character class of a code point, refined with the lookahead context the pattern needs."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3
    LAST_BLANK = 4
    LEADING_SPACE = 5
    APOSTROPHE_AND_ONE = 6
    APOSTROPHE_AND_TWO = 7
    TEXT_END = 8


class State(IntEnum):
    """Pre-tokenizer state, identifying the type of piece currently being read."""

    FINISHED = 0
    OTHERS = 1
    LETTERS = 2
    NUMBERS = 3
    BLANKS = 4
    AFTER_SPACE = 5
    ONE_TO_GO = 6
    TWO_TO_GO = 7


_START_STATES = {
    CharClass.OTHER: State.OTHERS,
    CharClass.LETTER: State.LETTERS,
    CharClass.NUMBER: State.NUMBERS,
    CharClass.BLANK: State.BLANKS,
    CharClass.LAST_BLANK: State.FINISHED,
    CharClass.LEADING_SPACE: State.AFTER_SPACE,
    CharClass.APOSTROPHE_AND_ONE: State.ONE_TO_GO,
    CharClass.APOSTROPHE_AND_TWO: State.TWO_TO_GO,
    CharClass.TEXT_END: State.FINISHED,
}


def split_at_piece_boundaries(texts: Texts) -> Iterator[Texts]:
    """Chunk texts without changing their pre-tokenization: whitespace after non-whitespace always starts a piece."""
    return texts.parts(
        never_after=bytes(
            chr(code_point).encode()[-1] for code_point in characters.WHITE_SPACE
        )
    )


def find_piece_starts(texts: Texts) -> np.ndarray:
    """Return the starting byte offset of each piece in the UTF-8 texts. Every byte belongs to a piece."""
    code_points = texts.code_points()
    text_ends = code_points.offsets[1:] + np.arange(len(texts))
    char_classes = _classify(
        np.insert(code_points.units, code_points.offsets[1:], 0), text_ends
    )
    class_function_ids, composition_table, final_states, boundary_table = (
        _build_transition_tables()
    )
    states = np.roll(
        final_states.take(
            _prefix_scan(class_function_ids.take(char_classes), composition_table)
        ),
        1,
    )
    is_piece_start = np.delete(
        boundary_table.take(states * np.uint8(len(CharClass)) + char_classes), text_ends
    )
    return np.flatnonzero(texts.units & 0xC0 != 0x80)[is_piece_start]


def _transition(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the next state and whether the code point starts a new piece."""
    if state == State.TWO_TO_GO and char_class == CharClass.LETTER:
        return State.ONE_TO_GO, False
    if state == State.ONE_TO_GO and char_class == CharClass.LETTER:
        return State.FINISHED, False
    if state in (State.OTHERS, State.AFTER_SPACE) and char_class in (
        CharClass.APOSTROPHE_AND_ONE,
        CharClass.APOSTROPHE_AND_TWO,
    ):
        return State.OTHERS, False
    continues_piece = (
        state == State.AFTER_SPACE
        or state == _START_STATES[char_class] != State.FINISHED
    )
    return _START_STATES[char_class], not continues_piece


@cache
def _build_transition_tables() -> tuple[np.ndarray, ...]:
    """Enumerate the transition functions of all character class sequences and precompute their compositions."""

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    class_functions = [
        tuple(_transition(state, char_class)[0] for state in State)
        for char_class in CharClass
    ]
    functions = list(dict.fromkeys(class_functions))
    for function in functions:
        functions += sorted(
            {compose(function, step) for step in class_functions}.difference(functions)
        )
    function_to_id = {function: i for i, function in enumerate(functions)}
    return (
        np.array([function_to_id[function] for function in class_functions], np.uint8),
        np.array(
            [
                [function_to_id[compose(first, second)] for second in functions]
                for first in functions
            ],
            np.uint8,
        ),
        np.array([function[State.FINISHED] for function in functions], np.uint8),
        np.array(
            [
                _transition(state, char_class)[1]
                for state in State
                for char_class in CharClass
            ]
        ),
    )


@cache
def _base_char_classes() -> np.ndarray:
    char_classes = np.full(characters.CODE_POINTS, CharClass.OTHER, np.uint8)
    char_classes[characters.letters()] = CharClass.LETTER
    char_classes[characters.numbers()] = CharClass.NUMBER
    char_classes[list(characters.WHITE_SPACE)] = CharClass.BLANK
    return char_classes


def _classify(code_points: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    char_classes = _base_char_classes().take(code_points)
    char_classes[text_ends] = CharClass.TEXT_END
    last_blanks = np.flatnonzero(
        (char_classes[:-1] == CharClass.BLANK.value)
        & (char_classes[1:] < CharClass.BLANK.value)
    )
    char_classes[last_blanks] = np.where(
        code_points[last_blanks] == ord(" "),
        CharClass.LEADING_SPACE,
        CharClass.LAST_BLANK,
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[code_points[positions + offset] == ord(letter)]
        char_classes[positions] = (
            CharClass.APOSTROPHE_AND_ONE
            if len(suffix) == 1
            else CharClass.APOSTROPHE_AND_TWO
        )
    return char_classes


def _prefix_scan(function_ids: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Compute an inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill in even indices."""
    if len(function_ids) < 2:
        return function_ids

    def compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return composition_table.take(
            first[: len(second)] * np.uint16(len(composition_table)) + second
        )

    prefixes = function_ids.copy()
    prefixes[1::2] = pair_prefixes = _prefix_scan(
        compose(function_ids[::2], function_ids[1::2]), composition_table
    )
    prefixes[2::2] = compose(pair_prefixes, function_ids[2::2])
    return prefixes
