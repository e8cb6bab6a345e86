"""Byte-pair encoding (BPE): repeatedly merge the adjacent pair that forms the lowest-rank token, leftmost first."""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from wardmill.llm.arrays import find_sorted, lengths_to_offsets
from wardmill.llm.texts import Texts

_NO_TOKEN = (1 << 31) - 1

# Pieces up to this size are merged in a vectorized batch, one merge per piece per iteration. Longer ones use a heap.
_SHORT_BYTES = 32


class PairMerger:
    """Applies BPE merges by rank. ``tokens`` must include all 256 bytes. In-vocabulary pieces are never split."""

    def __init__(self, tokens: Sequence[bytes | None]):
        self._ranks = ranks = {
            token: rank for rank, token in enumerate(tokens) if token
        }
        self._byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = sorted(
            (ranks[token[:split_idx]] << 32 | ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        )
        self._pairs = np.array([pair for pair, _ in merges], np.int64)
        self._joined = np.array([*(rank for _, rank in merges), _NO_TOKEN])

    def merge(self, pieces: Sequence[bytes]) -> dict[bytes, bytes]:
        """Map each piece to its token IDs, packed as 32-bit integers."""
        short_pieces = [
            piece
            for piece in pieces
            if len(piece) <= _SHORT_BYTES and piece not in self._ranks
        ]
        merged = dict(zip(short_pieces, self._merge_together(Texts.of(short_pieces))))
        for piece in pieces:
            if piece not in merged:
                merged[piece] = np.array(self._merge_alone(piece), np.int32).tobytes()
        return merged

    def _merge_together(self, pieces: Texts) -> np.ndarray:
        def get_pair_ranks(positions: np.ndarray) -> np.ndarray:
            return self._joined[
                find_sorted(self._pairs, ids[positions] << 32 | ids[positions + 1])
            ]

        # Surround each piece with sentinel IDs so that merges never cross piece boundaries.
        ids = np.insert(self._byte_ranks[pieces.units], pieces.offsets, _NO_TOKEN)
        boundaries = pieces.offsets + np.arange(len(pieces) + 1)
        ranks = get_pair_ranks(np.arange(len(ids) - 1))
        while len(ranks):
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), boundaries[:-1]
            )
            can_merge = best_pairs >> 32 < _NO_TOKEN
            positions = best_pairs[can_merge] & 0xFFFFFFFF
            if not len(positions):
                break
            ids[positions] = ranks[positions]
            ids, ranks, boundaries = (
                np.delete(ids, positions + 1),
                np.delete(ranks, positions + 1),
                boundaries - lengths_to_offsets(can_merge),
            )
            positions -= np.arange(len(positions))
            ranks[positions - 1], ranks[positions] = get_pair_ranks(
                positions - 1
            ), get_pair_ranks(positions)
        packed = np.delete(ids, boundaries).astype(np.int32)
        offsets = (boundaries - np.arange(len(boundaries))) * packed.itemsize
        return (
            Texts(packed.view(np.uint8), offsets)
            .to_arrow()
            .to_numpy(zero_copy_only=False)
        )

    def _merge_alone(self, piece: bytes) -> list[int]:
        get_rank, size = self._ranks.get, len(piece)
        if (piece_rank := get_rank(piece)) is not None:
            return [piece_rank]
        # Tokens form a linked list indexed by start offset. A heap entry is stale once either of its tokens changes.
        ends = [*range(1, size + 1), -1]
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, -1, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
        return [get_rank(piece[start:end]) for start, end in enumerate(ends) if end > 0]
