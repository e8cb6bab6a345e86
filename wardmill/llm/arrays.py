"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array.

Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``, as in Arrow's list layout.
"""

from functools import cache

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_POWER_CACHE_SIZE = 1 << 19


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each sequence along the first axis. Empty sequences sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in the sorted ``keys``, or ``len(keys)`` if it is not found."""
    indices = np.searchsorted(keys, queries)
    if len(keys):
        indices[keys.take(indices, mode="clip") != queries] = len(keys)
    return indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so that each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.full(count, factor, np.uint64))
        for factor in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


@cache
def _cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_POWER_CACHE_SIZE)


class RollingHash:
    """Computes the 64-bit polynomial hash of any slice of an array in constant time.

    Equal slices have equal hashes regardless of position, even across arrays.
    """

    def __init__(self, values: np.ndarray):
        powers, self._inverse_powers = (
            _cached_powers()
            if len(values) < _POWER_CACHE_SIZE
            else _powers(len(values) + 1)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers[1 : len(values) + 1] * values, out=self._sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` values, indexed by start position."""
        count = max(len(self._sums) - width, 0)
        return (self._sums[width:] - self._sums[:count]) * self._inverse_powers[:count]
