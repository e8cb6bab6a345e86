"""Encode texts and text pairs as fixed-length token id sequences using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardmill.operators.sizing import repartition_small_scan
from wardmill.sources.storage import MissingSourceError
from wardmill.sources.workspace import ship_package


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path under ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env var."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingSourceError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR, to the folder that holds {name}."
        )
    return Path(directory) / name


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, which is serialized to the executors, and its special token ids."""

    definition: str = field(repr=False)
    start_id: int
    separator_id: int
    pad_id: int = 0

    @classmethod
    def from_file(
        cls, path: str | Path, frame: tuple[int, int] | None = None, pad_id: int = 0
    ) -> "Vocabulary":
        """Load a vocabulary. ``frame`` is (start id, separator id) and defaults to the ids in the file's template."""
        definition = Path(path).read_text(encoding="utf-8")
        start_id, separator_id = frame or _load_tokenizer(definition).encode("").ids
        return cls(definition, start_id, separator_id, pad_id)

    def tokenize(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text, without truncation, padding or special tokens."""
        encodings = _load_tokenizer(self.definition).encode_batch_fast(
            texts, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


@cache
def _load_tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Treat special tokens in the input as plain text, so they cannot terminate the sequence early.
    tokenizer.encode_special_tokens = True
    return tokenizer


def _token_ids(text_col: str, vocabulary: Vocabulary) -> Column:
    @F.arrow_udf("array<int>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.array(
            vocabulary.tokenize(texts.fill_null("").to_pylist()), pa.list_(pa.int32())
        )

    return tokenize(text_col)


def encode_text(
    df: DataFrame, columns: Sequence[str], vocabulary: Vocabulary, length: int
) -> DataFrame:
    """Add ``input_ids`` and ``attention_mask`` arrays of exactly ``length`` elements for one or two text columns.

    The layout is the start id, each text followed by the separator, then padding. Pairs are truncated from the
    end of the longer text, or of the second on a tie. Nulls are treated as empty strings.
    """
    max_tokens = length - 1 - len(columns)
    if len(columns) not in (1, 2) or max_tokens < 0:
        raise ValueError(
            "Give one or two text columns and a length that holds their special tokens."
        )
    ship_package(df.sparkSession)
    id_cols = [f"_tokens_{position}" for position in range(len(columns))]
    tokenized = repartition_small_scan(df).withColumns(
        {c: _token_ids(text, vocabulary) for c, text in zip(id_cols, columns)}
    )

    limits = [F.lit(max_tokens)]
    if len(columns) == 2:
        n_first = F.least(
            F.size(id_cols[0]),
            F.greatest(max_tokens - F.size(id_cols[1]), F.lit((max_tokens + 1) // 2)),
        )
        limits = [n_first, max_tokens - n_first]
    segments = [F.lit([vocabulary.start_id])]
    for id_col, limit in zip(id_cols, limits):
        segments += [F.slice(id_col, 1, limit), F.lit([vocabulary.separator_id])]

    seq_len = F.size("_framed")
    return tokenized.withColumn("_framed", F.concat(*segments)).select(
        *df.columns,
        F.concat(
            "_framed", F.array_repeat(F.lit(vocabulary.pad_id), length - seq_len)
        ).alias("input_ids"),
        F.concat(
            F.array_repeat(F.lit(1), seq_len),
            F.array_repeat(F.lit(0), length - seq_len),
        ).alias("attention_mask"),
    )
