"""Byte-level BPE encoding and decoding with a given vocabulary. Special tokens are treated as ordinary text."""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmill.llm.arrays import lengths_to_offsets
from wardmill.llm.pair_merging import PairMerger
from wardmill.llm.pretokenize import split_at_piece_boundaries, find_piece_starts
from wardmill.llm.texts import (
    Texts,
    list_array,
    prepare_workers,
    slices_by_size,
    with_text_columns,
)

_TOKENS_SCHEMA = "token_ids array<int>, token_offsets array<int>"

_CACHE_BYTES = 48 << 20
_BYTES_PER_ENTRY = 120


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by token id. Lower ids merge first; unused ids hold None."""

    tokens: tuple[bytes | None, ...]

    def __post_init__(self):
        if not {bytes([byte]) for byte in range(256)} <= set(self.tokens):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a ``.tiktoken``-style file with a Base64 token and its rank per line. Only the driver reads it."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(tuple(map(tokens_by_rank.get, range(max(tokens_by_rank) + 1))))


class Codec:
    """Encodes and decodes batches in one process, caching the merge results of recent pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokens = pa.array(vocabulary.tokens, pa.large_binary())
        self._lengths = (
            pc.binary_length(self._tokens).fill_null(0).to_numpy().astype(np.int32)
        )
        self._merged: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    @cached_property
    def _merger(self) -> PairMerger:
        return PairMerger(self._vocabulary.tokens)

    def encode(self, texts: Texts) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and the starting byte offset of each token within that text."""
        ids = Texts.joined(map(self._token_ids, split_at_piece_boundaries(texts)))
        lengths = self._lengths[ids.units]
        token_starts = lengths.cumsum(dtype=np.int32) - lengths
        token_starts -= texts.offsets[:-1].astype(np.int32).repeat(np.diff(ids.offsets))
        return list_array(ids.offsets, ids.units), list_array(ids.offsets, token_starts)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        token_lists = pa.LargeListArray.from_arrays(
            offsets, tokens, mask=id_lists.is_null()
        )
        return pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )

    def _token_ids(self, texts: Texts) -> Texts:
        starts = find_piece_starts(texts)
        pieces = (
            Texts(texts.units, np.append(starts, len(texts.units)))
            .to_arrow()
            .dictionary_encode()
        )
        packed_ids = Texts.of(
            self._packed_ids(pieces.dictionary.to_numpy(zero_copy_only=False)).take(
                pieces.indices
            )
        )
        ids = packed_ids.units.view(np.int32)
        return Texts(
            ids,
            packed_ids.offsets[np.searchsorted(starts, texts.offsets)] // ids.itemsize,
        )

    def _packed_ids(self, pieces: Sequence[bytes]) -> pa.Array:
        if self._cached_bytes > _CACHE_BYTES:
            self._merged, self._cached_bytes = {}, 0
        cache_misses = list(filterfalse(self._merged.__contains__, pieces))
        self._merged |= self._merger.merge(cache_misses)
        self._cached_bytes += _BYTES_PER_ENTRY * len(cache_misses) + 5 * sum(
            map(len, cache_misses)
        )
        return pa.array(list(map(self._merged.__getitem__, pieces)), pa.large_binary())


@lru_cache(maxsize=1)
def _get_codec(vocabulary: Vocabulary) -> Codec:
    """Return the worker process's shared codec, so that its cache is reused across tasks."""
    return Codec(vocabulary)


class _WorkerCodec:
    """A handle serialized with each task instead of the codec. Resolves the worker's codec lazily."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    @cached_property
    def codec(self) -> Codec:
        return _get_codec(self._vocabulary)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the starting UTF-8 byte offset of each token.

    The offsets map any token range back to the source text. Null or empty text produces no tokens. Each row
    is encoded independently and in full, without a shuffle. Existing columns with these names are replaced.
    """
    worker = _WorkerCodec(vocabulary)
    return with_text_columns(
        docs, [text_col], _TOKENS_SCHEMA, lambda texts: worker.codec.encode(texts)
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Run ``encode`` and then ``decode`` in one Python worker per task; separate calls would need two."""
    worker = _WorkerCodec(vocabulary)

    def encode_and_decode(texts: Texts) -> tuple:
        ids, offsets = worker.codec.encode(texts)
        return ids, offsets, worker.codec.decode(ids)

    return with_text_columns(
        docs, [text_col], f"{_TOKENS_SCHEMA}, decoded binary", encode_and_decode
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column, which is null if the list is null or has a null or unknown id.

    The column is binary because a slice of a text's tokens may end in the middle of a character.
    """
    prepare_workers(docs.sparkSession)
    worker = _WorkerCodec(vocabulary)

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices_by_size(
                pc.list_value_length(batch).fill_null(0).to_numpy()
            ):
                yield worker.codec.decode(batch[row_slice])

    return docs.withColumn("decoded", decode_batches(token_ids_col))
