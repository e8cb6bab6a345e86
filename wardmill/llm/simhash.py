"""Near-duplicate detection using SimHash (Charikar 2002) and a Gray-order index."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardmill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from wardmill.llm.components import connected_components
from wardmill.llm.gray_index import PAGE_SIZE, find_spanning_edges
from wardmill.llm.texts import (
    Texts,
    document_key,
    pack_columns,
    unpack_columns,
    with_text_columns,
)
from wardmill.operators.joins import lookup_join
from wardmill.operators.sizing import repartition_small_scan
from wardmill.sources.workspace import materialize, materialize_result

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


def with_simhash(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``simhash``, a bigint fingerprint of the bits set in more than half of the text's shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle is ``shingle_words`` consecutive words,
    joined by spaces and hashed with XXH64; duplicate shingles count every time. A shorter text forms a single
    shingle, and a null or blank text hashes to 0.
    """
    return with_text_columns(
        docs,
        [text],
        "simhash long",
        partial(_compute_simhashes, shingle_words=shingle_words),
    )


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each row's id, ``simhash`` and ``component_id``, the minimum id in its connected component.

    Documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``, so all
    texts without words form one group. Duplicate rows are preserved. Rows with null ids are connected like any
    other, and ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    hashed = _hash_documents(docs, doc_id, text, shingle_words)
    grouped = lookup_join(
        hashed,
        _select_group_representatives(hashed, max_distance, page_size),
        ["simhash"],
        "left",
    )
    return grouped.select(
        F.col("id").alias(doc_id),
        "simhash",
        F.coalesce("leader.id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``near_duplicate_groups``.

    A row with the group's minimum id is kept. A row with a null id is kept only if every id in the group is null.
    """
    key = document_key(doc_id, text)

    def build_representative_keys() -> DataFrame:
        hashed = _hash_documents(docs, doc_id, text, shingle_words)
        grouped = lookup_join(
            hashed,
            _select_group_representatives(hashed, max_distance, PAGE_SIZE),
            ["simhash"],
            "left",
        )
        return grouped.select(
            *(F.coalesce(F.col("leader")[name], name).alias(name) for name in key)
        ).distinct()

    # Duplicate rows are combined map-side before the only shuffle of the texts. The join reuses that partitioning.
    deduped = pack_columns(docs, **key).dropDuplicates(list(key))
    return unpack_columns(
        deduped.join(
            materialize_result(docs.sparkSession, build_representative_keys), list(key)
        ),
        docs,
    )


def _hash_documents(
    docs: DataFrame, doc_id: str, text: str, shingle_words: int
) -> DataFrame:
    texts = repartition_small_scan(
        docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    )
    hashed = with_simhash(
        texts.withColumns(document_key("id", "text")), shingle_words=shingle_words
    )
    return materialize(hashed.drop("text"))


def _select_group_representatives(
    hashed: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Map each fingerprint in a multi-row group to the id and key of the group's representative row."""

    def build() -> DataFrame:
        sort_key = F.struct(
            F.isnull("id").alias("unnamed"), "id", "id_hash", "text_hash"
        )
        by_code = hashed.groupBy(F.col("simhash").alias("code"))
        codes = materialize(
            by_code.agg(F.min(sort_key).alias("leader"), F.count("*").alias("n_rows"))
        )
        edges = find_spanning_edges(codes.select("code"), max_distance, page_size)
        components = connected_components(edges).withColumnRenamed("node", "code")
        with_roots = materialize(
            codes.join(components, "code", "left").withColumn(
                "root", F.coalesce("root", "code")
            )
        )
        groups = with_roots.groupBy("root").agg(
            F.min("leader").alias("leader"), F.sum("n_rows").alias("n_rows")
        )
        representatives = lookup_join(
            with_roots.select("code", "root"),
            groups.filter(F.col("n_rows") > 1),
            ["root"],
        )
        return representatives.select(F.col("code").alias("simhash"), "leader")

    return materialize_result(hashed.sparkSession, build)


def _compute_simhashes(texts: Texts, shingle_words: int) -> tuple[np.ndarray]:
    bit_votes = sum(
        _count_bit_votes(chunk, shingle_words)
        for chunk in _iter_word_chunks(texts, shingle_words)
    )
    return (np.packbits(bit_votes > 0).view("<i8"),)


def _iter_word_chunks(texts: Texts, shingle_words: int) -> Iterator[list[list[bytes]]]:
    """Yield the words of each text. Chunks of a long text overlap such that each shingle lies in exactly one."""
    chunks = (
        [text.lower().split() for text in part.to_arrow().to_pylist()]
        for part in texts.parts()
    )
    pending = next(chunks)
    for (next_words,) in chunks:
        (words,) = pending
        if next_words and len(words) >= shingle_words:
            yield pending
            words = words[len(words) - shingle_words + 1 :]
        pending = [words + next_words]
    yield pending


def _count_bit_votes(word_lists: list[list[bytes]], shingle_words: int) -> np.ndarray:
    """Return, per word list and bit, the number of shingle hashes with the bit set minus the number without."""
    # Append one space to every word so that each shingle is a contiguous slice of the text.
    normalized = Texts.of([b" ".join([*word_list, b""]) for word_list in word_lists])
    words = normalized.runs(normalized.units != ord(" "))
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_idx = offsets_to_segment_ids(lengths_to_offsets(n_shingles))
    first_idx = concat_ranges(words.offsets[:-1], n_shingles)
    last_idx = np.minimum(first_idx + shingle_words, words.offsets[1:][text_idx]) - 1

    data = normalized.units.tobytes()
    bounds = zip(words.starts[first_idx].tolist(), words.ends[last_idx].tolist())
    hashes = np.array(
        [xxh64_intdigest(data[start:end], _SEED) for start, end in bounds], "<u8"
    )
    set_bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(normalized) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(set_bit_counts) - n_shingles[:, None]
