"""Suffix array construction by induced sorting (SA-IS), and permuted longest-common-prefix (PLCP) arrays.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A suffix is *S-type* if it
is smaller than the suffix at the next position and *L-type* if it is larger. An *LMS* (leftmost S-type) suffix is
an S-type suffix preceded by an L-type suffix.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardmill.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# A scan is vectorized when at least _ARRAY_STEP slots are ready; otherwise it loops over _SINGLE_STEPS slots.
_ARRAY_STEP = 96
_SINGLE_STEPS = 384

_COMPARISON_BATCH_SIZE = 1 << 22


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of an array of small non-negative integers, in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.int32)
    np.add(data, 1, out=symbols[:-1], dtype=np.int32)
    return _sort_suffixes(symbols)[1:]


def permuted_lcp(data: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in ``order`` and their LCP length, indexed by position in ``data``.

    The predecessor of the smallest suffix is the empty suffix, ``len(data)``. If both suffixes are preceded by the
    same symbol, the LCP is reducible: it is one less than at the previous position. Only irreducible values are
    computed by direct comparison.
    """
    size = len(data)
    previous = np.full(size, size, np.int32)
    previous[order[1:]] = order[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (previous[1:] == previous[:-1] + 1) & (
        data[:-1] == data.take(previous[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, previous[irreducible]
    )
    return previous, np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes with SA-IS. ``symbols`` must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)
    l_pass = _InducedSortPass(symbols, ~is_s_type)
    s_pass = _InducedSortPass(symbols.max() - symbols, is_s_type)

    def induce(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        l_sorted = l_pass.induce(seeds)
        return l_sorted, np.append(
            np.int32(len(symbols) - 1), s_pass.induce(l_sorted[::-1])[::-1]
        )

    _, by_substring = induce(lms_starts[_stable_argsort(symbols[lms_starts])])
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        by_substring[is_lms[by_substring]]
    ]
    lms_names = _name_lms_substrings(symbols, lms_starts, lms_order)
    if lms_names.max() < len(lms_names) - 1:
        lms_order = _sort_suffixes(lms_names)

    l_suffixes, s_suffixes = induce(lms_starts[lms_order])
    # Within each symbol's bucket, L-type suffixes precede S-type suffixes.
    bucket_sizes = np.column_stack([l_pass.sizes, s_pass.sizes[::-1]])
    bucket_sizes[0, 1] = 1
    is_s_slot = np.tile([False, True], len(bucket_sizes)).repeat(bucket_sizes.ravel())
    result = np.empty(len(symbols), np.int32)
    result[is_s_slot], result[~is_s_slot] = s_suffixes, l_suffixes
    return result


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. The type of a run of equal symbols depends on the symbol after the run."""
    run_starts = np.flatnonzero(is_run_start(symbols))
    is_s_run = np.append(np.diff(symbols[run_starts]) > 0, True)
    return is_s_run.repeat(np.diff(run_starts, append=len(symbols)))


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    packed_keys = (keys.astype(np.int64) << 32) + np.arange(len(keys))
    packed_keys.sort()
    return packed_keys & 0xFFFFFFFF


def _name_lms_substrings(
    symbols: np.ndarray, starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Name each LMS substring by its dense rank. ``order`` is the permutation that sorts the substrings."""
    lengths = (np.diff(starts, append=len(symbols) - 1) + 1)[order]
    starts = starts[order]
    is_new_name = is_run_start(lengths)
    tied = np.flatnonzero(~is_new_name)
    segment_ids = offsets_to_segment_ids(lengths_to_offsets(lengths[tied]))
    positions = concat_ranges(starts[tied], lengths[tied])
    is_mismatch = (
        symbols[positions]
        != symbols[positions + (starts[tied - 1] - starts[tied])[segment_ids]]
    )
    is_new_name[tied[segment_ids[is_mismatch]]] = True
    names = np.empty(len(order), np.int32)
    names[order] = np.cumsum(is_new_name) - 1
    return names


class _InducedSortPass:
    """One induced sorting pass, which sorts all L-type suffixes given the order of their successors.

    With the alphabet reversed, it sorts the S-type suffixes instead. The queue has one bucket per symbol, holding
    the suffixes to be induced followed by the seeds. All slots up to the next empty one are processed as a batch.
    """

    def __init__(self, symbols: np.ndarray, is_induced: np.ndarray):
        self._symbols = symbols
        self.sizes = np.bincount(
            symbols[:-1][is_induced[:-1]], minlength=symbols.max() + 1
        )
        self._bucket_before = np.append(
            np.int32(-1), np.where(is_induced[:-1], symbols[:-1], np.int32(-1))
        )

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        seeds = seeds[self._bucket_before[seeds] >= 0]
        seed_buckets = self._symbols[seeds]
        seed_slots = np.arange(len(seeds)) + np.cumsum(self.sizes)[seed_buckets]
        heads = lengths_to_offsets(
            self.sizes + np.bincount(seed_buckets, minlength=len(self.sizes))
        )
        queue = np.full(heads[-1], -1, np.int32)
        queue[seed_slots] = seeds

        cursor, lookahead = 0, _SINGLE_STEPS
        while cursor < len(queue):
            window = queue[cursor : cursor + lookahead]
            min_idx = int(window.argmin())
            ready = window[:min_idx] if window[min_idx] < 0 else window
            if len(ready) >= _ARRAY_STEP:
                self._place_together(ready, queue, heads)
                cursor += len(ready)
            else:
                self._place_singly(
                    queue[cursor : cursor + _SINGLE_STEPS].data, queue.data, heads.data
                )
                cursor += _SINGLE_STEPS
            lookahead = 4 * len(ready) + _SINGLE_STEPS
        return np.delete(queue, seed_slots)

    def _place_together(
        self, suffixes: np.ndarray, queue: np.ndarray, heads: np.ndarray
    ) -> None:
        buckets = self._bucket_before.take(suffixes)
        inducing_idx = (buckets >= 0).nonzero()[0]
        packed_keys = (buckets.take(inducing_idx).astype(np.int64) << 32) + inducing_idx
        packed_keys.sort()
        buckets = packed_keys >> 32
        slots = (
            heads.take(buckets)
            + np.arange(len(buckets))
            - buckets.searchsorted(buckets)
        )
        queue[slots] = suffixes.take(packed_keys & 0xFFFFFFFF) - 1
        np.add.at(heads, buckets, 1)

    def _place_singly(
        self, suffixes: memoryview, queue: memoryview, heads: memoryview
    ) -> None:
        bucket_before = self._bucket_before.data
        for suffix in suffixes:
            bucket = bucket_before[suffix]
            if bucket >= 0:
                queue[heads[bucket]] = suffix - 1
                heads[bucket] += 1


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, increasing the comparison stride as fewer pairs remain."""
    max_lengths = len(data) - np.maximum(left, right)
    padded = np.concatenate([data, data])
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(max_lengths > 0)
    stride = 4
    while len(active):
        stride = min(
            4 * stride, max(_COMPARISON_BATCH_SIZE // len(active), 16), len(data)
        )
        windows = sliding_window_view(padded, stride)
        n_matched = lengths[active]
        is_mismatch = (
            windows[left[active] + n_matched] != windows[right[active] + n_matched]
        )
        first_mismatch = is_mismatch.argmax(axis=1)
        has_mismatch = is_mismatch[np.arange(len(first_mismatch)), first_mismatch]
        lengths[active] += np.where(has_mismatch, first_mismatch, stride)
        active = active[~has_mismatch & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)
