"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman 1998).

Input is case-folded, and each run of non-letters is collapsed to a single space. Models are stored as sorted
arrays of n-gram hashes with one value per hash, and queried by binary search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from wardmill.llm import characters
from wardmill.llm.arrays import (
    RollingHash,
    find_sorted,
    mix64,
    lengths_to_offsets,
    segment_sums,
)
from wardmill.llm.texts import Texts

_SPACE = ord(" ")


@cache
def _symbols() -> np.ndarray:
    return np.where(
        characters.letters() | characters.marks(),
        characters.folded(),
        np.uint32(_SPACE),
    )


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = mix64(hashes + column)
    return hashes


@dataclass(frozen=True)
class NGrams:
    """Distinct n-grams, each stored as a row of code points."""

    rows: np.ndarray

    @cached_property
    def by_order(self) -> list[tuple]:
        """The distinct hashes of the length-n suffixes and of their contexts, with inverse indices, for n = 1, 2, ..."""
        return [
            tuple(
                np.unique(_hash_rows(self.rows[:, -n:end]), return_inverse=True)
                for end in (None, -1)
            )
            for n in range(1, self.rows.shape[1] + 1)
        ]


def iter_ngram_chunks(texts: Texts, order: int) -> Iterator[tuple[NGrams, Texts]]:
    """Apply ``extract_ngrams`` to each chunk of UTF-8 texts, carrying context across chunk boundaries."""
    context = _SPACE
    for chunk in texts.parts():
        ngrams, ngram_ids = extract_ngrams(chunk.code_points(), order, context)
        yield ngrams, ngram_ids
        if len(ngram_ids.units):
            context = ngrams.rows[ngram_ids.units[-1], 1:]


def extract_ngrams(
    code_points: Texts, order: int, context: int | np.ndarray = _SPACE
) -> tuple[NGrams, Texts]:
    """Return the distinct n-grams, and the texts with each symbol encoded as the index of the n-gram ending at it.

    Each text is left-padded with ``order - 1`` symbols from ``context``.
    """
    symbols = np.insert(
        _symbols().take(code_points.units), code_points.offsets[1:], _SPACE
    )
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= symbols[:-1] != _SPACE
    offsets = lengths_to_offsets(
        segment_sums(keep_mask, code_points.offsets + np.arange(len(code_points) + 1))
    )

    pad_idx = offsets[:-1].repeat(order - 1)
    padded = np.insert(symbols[keep_mask], pad_idx, context)
    starts = np.delete(
        np.arange(1 - order, len(padded) + 1 - order), pad_idx + np.arange(len(pad_idx))
    )
    encoded = pa.array(RollingHash(padded).windows(order)[starts]).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy().astype(np.int64)
    ngram_starts = np.empty(len(encoded.dictionary), np.int64)
    ngram_starts[ngram_ids] = starts
    return NGrams(padded[ngram_starts[:, None] + np.arange(order)]), Texts(
        ngram_ids, offsets
    )


@dataclass(frozen=True)
class _LookupTable:
    """Sorted hashes and their values. An extra trailing value is the default for missing hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def look_up(self, unique_hashes: np.ndarray, inverse: np.ndarray) -> np.ndarray:
        return self.values[find_sorted(self.hashes, unique_hashes)][inverse]


class CharacterModel:
    """An n-gram model of the next symbol given its context, over ``alphabet_size`` possible symbols.

    It is estimated from the counts of distinct highest-order n-grams. Lower orders use continuation counts (the
    number of distinct preceding symbols). Each order's discount comes from the number of n-grams seen once and twice.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, alphabet_size: int):
        self._uniform = 1 / alphabet_size
        self._orders: list[tuple[_LookupTable, _LookupTable]] = []
        while ngrams.shape[1]:
            hashes, first_idx, inverse = np.unique(
                _hash_rows(ngrams), return_index=True, return_inverse=True
            )
            ngrams = ngrams[first_idx]
            counts = np.bincount(inverse, counts)
            context_hashes, context_idx = np.unique(
                _hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
            totals = np.bincount(context_idx, counts)
            discounted_probs = np.append(
                (counts - discount) / totals[context_idx], 0
            ).astype(np.float32)
            backoff_weights = np.append(
                discount * np.bincount(context_idx) / totals, 1
            ).astype(np.float32)
            self._orders.insert(
                0,
                (
                    _LookupTable(hashes, discounted_probs),
                    _LookupTable(context_hashes, backoff_weights),
                ),
            )
            ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))

    def bits(self, ngrams: NGrams) -> np.ndarray:
        """Return the surprisal, in bits, of the last symbol of each n-gram."""
        probability = np.full(len(ngrams.rows), self._uniform)
        for (discounted_probs, backoff_weights), (ngram_keys, context_keys) in zip(
            self._orders, ngrams.by_order, strict=True
        ):
            probability = (
                discounted_probs.look_up(*ngram_keys)
                + backoff_weights.look_up(*context_keys) * probability
            )
        return -np.log2(probability)
