"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Documents and items are tokenized twice: verbatim, and as templates with placeholders in their slots. Both
tokenizations are split into sliding windows, and documents are joined to items on the window hash. The matches between
one document and one item, in the same tokenization and at the same relative offset, make up an *alignment*. An
alignment is accepted if its slots, if any, are substituted consistently: each item value maps to one document value.

Items share a *form* if their full token sequences are equal apart from slot values, and values repeat in the same
slots. A document aligns identically with all items of a form, so only one representative per form is joined.

A size-bounded Bloom filter drops nearly all document windows before the join. It has no false negatives; an
oversized benchmark only raises the false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmill.llm.arrays import (
    RollingHash,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from wardmill.llm.templates import LITERAL, Tokenization, readings
from wardmill.llm.texts import (
    DOCUMENT_KEY,
    Texts,
    clean_text,
    document_key,
    list_array,
    map_batches,
    pack_columns,
    split_batches,
    unpack_columns,
)
from wardmill.operators.joins import skew_join, lookup_join
from wardmill.operators.sizing import repartition_small_scan
from wardmill.sources.workspace import materialize, materialize_result

# Maximum Bloom filter size in 64-bit words (32 MB).
MAX_FILTER_WORDS = 1 << 22

_VERBATIM = 0

_ALIGNMENT = ("item_id", "first_word", "n_words", "reparameterised")
_WINDOWS = "window long, start int, first_word int, end_word int, slots array<long>"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching documents to benchmark items.

    A window spans ``window_words`` words, with each slot counted as one. A shorter item is a single window. An item
    with fewer than ``min_item_words`` words, counting every word inside a slot, could occur by chance, so it only
    matches verbatim, as whole lines or sentences. ``min_consistency`` is the minimum fraction of distinct slot pairs
    that must map one-to-one; a value below 1 tolerates slot values that were equal in the item by coincidence.
    """

    window_words: int = 13
    min_item_words: int = 8
    min_consistency: float = 0.85

    def is_short(self, n_words: int | np.ndarray) -> bool | np.ndarray:
        return n_words < min(self.min_item_words, self.window_words)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Flag each row whose text contains a passage from ``benchmark``, a table of ``item_id`` and ``text``.

    Returns the id, ``contaminated``, ``n_items``, and the ``item_id``, ``first_word``, ``n_words`` and
    ``reparameterised`` flag of the longest alignment. Items are matched independently, and ties on alignment
    length go to the lowest item id. Case and punctuation are ignored. Null and empty texts on either side never
    match, rows with null or duplicate ids are processed like any other, and extra columns are ignored.
    """
    keyed = docs.select(
        F.col(doc_id).alias("id"),
        *(key.alias(name) for name, key in document_key(doc_id, text).items()),
    )
    joined = keyed.join(
        _find_contaminated(docs, benchmark, doc_id, text, config), DOCUMENT_KEY, "left"
    )
    return joined.select(
        F.col("id").alias(doc_id),
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *(f"longest.{name}" for name in _ALIGNMENT),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag, preserving all columns."""
    contaminated = _find_contaminated(docs, benchmark, doc_id, text, config)
    return unpack_columns(
        pack_columns(docs, **document_key(doc_id, text)).join(
            contaminated, DOCUMENT_KEY, "left_anti"
        ),
        docs,
    )


def _find_contaminated(
    docs: DataFrame, benchmark: DataFrame, doc_id: str, text: str, config: MatchConfig
) -> DataFrame:
    def build() -> DataFrame:
        item_windows = materialize(_item_windows(benchmark, config))
        deduped_windows = materialize(_deduplicate_items_by_form(item_windows))
        texts = repartition_small_scan(
            docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
        )
        keyed = texts.withColumns(document_key("id", "text")).select(
            *DOCUMENT_KEY, clean_text("text").alias("text")
        )
        matches = skew_join(
            materialize(_document_windows(keyed, deduped_windows, config)),
            deduped_windows,
            ["window"],
            "inner",
        )
        alignments = _align_matches(matches).filter(
            F.col("consistency") >= config.min_consistency
        )
        longest = F.min(F.struct((-F.col("n_words")).alias("rank"), *_ALIGNMENT))
        forms = F.sort_array(F.collect_set("form"))
        contaminated = materialize(
            alignments.groupBy(*DOCUMENT_KEY).agg(
                forms.alias("forms"), longest.alias("longest")
            )
        )
        return _with_item_counts(
            contaminated, item_windows.select("form", "item_id").distinct()
        )

    return materialize_result(docs.sparkSession, build)


def _with_item_counts(contaminated: DataFrame, form_items: DataFrame) -> DataFrame:
    """Replace ``forms`` with ``n_items``, computed once per distinct set of matched forms."""
    keyed = contaminated.withColumn("forms_hash", F.xxhash64("forms"))
    forms = keyed.select("forms_hash", F.explode("forms").alias("form")).distinct()
    items = skew_join(forms, materialize(form_items), ["form"], "inner")
    counts = items.groupBy("forms_hash").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items")
    )
    return lookup_join(keyed.drop("forms"), counts, ["forms_hash"]).drop("forms_hash")


def _align_matches(matches: DataFrame) -> DataFrame:
    """Group window matches into scored alignments. Each group collects at most one entry per word of its item."""
    slot_pairs = F.array_distinct(
        F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))
    )
    grouped = matches.groupBy(
        *DOCUMENT_KEY, "form", "item_id", F.col("start") - F.col("item_start")
    ).agg(
        F.min("first_word").alias("first_word"),
        (F.max("end_word") - F.min("first_word")).alias("n_words"),
        slot_pairs.alias("pairs"),
    )
    n_values = F.least(
        *(
            F.size(F.array_distinct(F.col("pairs")[side]))
            for side in ("item_slots", "slots")
        )
    )
    return grouped.withColumns(
        {
            "consistency": F.coalesce(
                F.try_divide(n_values, F.size("pairs")), F.lit(1.0)
            ),
            "reparameterised": F.col("pairs.item_slots") != F.col("pairs.slots"),
        }
    )


def _item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the verbatim and template windows of every benchmark item."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch, tokenization_id, tokens in _iter_tokenizations(batches):
            forms = _hash_forms(tokenization_id, tokens)
            widths = np.minimum(np.diff(tokens.offsets), config.window_words)
            if tokenization_id != _VERBATIM:
                widths[_is_low_information(tokens, config)] = 0
            for width in np.unique(widths[widths > 0]).tolist():
                item_idx, *columns = _build_windows(tokenization_id, tokens, width)
                keys = (batch[name].take(item_idx) for name in ("item_id", "text_hash"))
                columns = [
                    *keys,
                    forms[item_idx],
                    np.full(len(item_idx), tokenization_id),
                    widths[item_idx],
                    *columns,
                ]
                yield [
                    pa.array(column).filter(widths[item_idx] == width)
                    for column in columns
                ]

    texts = benchmark.select(
        F.col("item_id").cast("long"), clean_text("text").alias("text")
    )
    schema = (
        f"item_id long, text_hash long, form long, reading int, width int, {_WINDOWS}"
    )
    return map_batches(
        texts.withColumn("text_hash", F.xxhash64("text")), schema, extract_windows
    )


def _is_low_information(templates: Tokenization, config: MatchConfig) -> np.ndarray:
    """Flag items that are short, or have so few literals that any non-short window would be over two thirds slots."""
    n_words = np.diff(templates.bounds[templates.offsets])
    n_literals = segment_sums(templates.kinds == LITERAL, templates.offsets)
    return config.is_short(n_words) | config.is_short(3 * n_literals)


def _hash_forms(number: int, tokens: Tokenization) -> np.ndarray:
    """Hash each text's canonical tokens together with the position where each slot value first occurs.

    ``number`` is the tokenization id, which salts the hash.
    """
    slot_idx = np.flatnonzero(tokens.kinds != LITERAL)
    text_idx = offsets_to_segment_ids(tokens.offsets)[slot_idx]
    values = np.column_stack([text_idx, tokens.values[slot_idx].view(np.int64)])
    _, first_idx, inverse = np.unique(
        values, axis=0, return_index=True, return_inverse=True
    )
    pattern = np.zeros(len(tokens.kinds), np.uint64)
    pattern[slot_idx] = slot_idx[first_idx[inverse.ravel()]] - tokens.offsets[text_idx]
    hashes = RollingHash(mix64(tokens.canonical + pattern)).slices(
        tokens.offsets[:-1], tokens.offsets[1:]
    )
    return mix64(hashes + np.uint64(number)).view(np.int64)


def _deduplicate_items_by_form(item_windows: DataFrame) -> DataFrame:
    """Keep the windows of the lowest-id item of each form, breaking ties by text hash."""
    first_item = F.min(
        F.struct("item_id", "text_hash", F.col("slots").alias("item_slots"))
    )
    grouped = item_windows.groupBy(
        "form", "window", "reading", "width", F.col("start").alias("item_start")
    )
    return grouped.agg(
        first_item["item_id"].alias("item_id"),
        first_item["item_slots"].alias("item_slots"),
    )


def _document_windows(
    texts: DataFrame, item_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the candidate document windows that pass a Bloom filter built from ``item_windows``."""
    counts_by_shape = {
        (tokenization_id, width): n
        for tokenization_id, width, n in item_windows.groupBy("reading", "width")
        .count()
        .collect()
    }
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        _BloomFilter.of(item_windows, sum(counts_by_shape.values()))
    )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch, tokenization_id, tokens in _iter_tokenizations(batches):
            for width in (
                width
                for item_tokenization_id, width in counts_by_shape
                if item_tokenization_id == tokenization_id
            ):
                whole_sentences = tokenization_id == _VERBATIM and config.is_short(
                    width
                )
                doc_idx, *columns = _build_windows(
                    tokenization_id,
                    tokens,
                    width,
                    broadcast_filter.value,
                    whole_sentences,
                )
                yield *(batch[name].take(doc_idx) for name in DOCUMENT_KEY), *columns

    return map_batches(
        texts, f"id_hash long, text_hash long, {_WINDOWS}", extract_windows
    )


def _iter_tokenizations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, int, Tokenization]]:
    for batch in split_batches(batches, "text"):
        for tokenization_id, tokens in enumerate(readings(Texts.of(batch["text"]))):
            yield batch, tokenization_id, tokens


def _build_windows(
    number: int,
    tokens: Tokenization,
    width: int,
    bloom_filter: "_BloomFilter | None" = None,
    whole_sentences: bool = False,
) -> tuple:
    """Return each window's text index, followed by the ``_WINDOWS`` columns.

    ``number`` is the tokenization id, which salts the hash. Windows that are over two thirds slots are dropped:
    such a template is too generic and would match any table.
    """
    hashes = mix64(RollingHash(tokens.canonical).windows(width) + np.uint64(number))
    starts = bloom_filter.places_in(hashes) if bloom_filter else np.arange(len(hashes))
    if whole_sentences:
        starts = starts[
            tokens.breaks[tokens.bounds[starts]]
            & tokens.breaks[tokens.bounds[starts + width]]
        ]
    text_idx = np.searchsorted(tokens.offsets, starts, "right") - 1
    token_idx = starts[:, None] + np.arange(width)
    is_slot = tokens.kinds[token_idx] != LITERAL
    is_valid = (starts + width <= tokens.offsets[text_idx + 1]) & (
        3 * is_slot.sum(axis=1) <= 2 * width
    )
    starts, text_idx, token_idx, is_slot = (
        column[is_valid] for column in (starts, text_idx, token_idx, is_slot)
    )

    slots = list_array(
        lengths_to_offsets(is_slot.sum(axis=1)),
        tokens.values[token_idx[is_slot]].view(np.int64),
    )
    word_bounds = (
        tokens.bounds[idx] - tokens.bounds[tokens.offsets[text_idx]]
        for idx in (starts, starts + width)
    )
    return (
        text_idx,
        hashes[starts].view(np.int64),
        starts - tokens.offsets[text_idx],
        *word_bounds,
        slots,
    )


@dataclass(frozen=True)
class _BloomFilter:
    """Blocked Bloom filter. A hash's low bits select a word, and each 6-bit field at ``SHIFTS`` selects a bit in it."""

    words: np.ndarray

    SHIFTS = (34, 40, 46, 52, 58)

    @classmethod
    def of(cls, item_windows: DataFrame, n_windows: int) -> "_BloomFilter":
        words = np.zeros(min(2 << n_windows.bit_length(), MAX_FILTER_WORDS), np.int64)
        bitmask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(window, {shift}) & 63))"
                for shift in cls.SHIFTS
            )
        )
        nonzero_words = (
            item_windows.groupBy(F.col("window").bitwiseAND(len(words) - 1))
            .agg(F.bit_or(bitmask))
            .toArrow()
        )
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words.view(np.uint64))

    def places_in(self, hashes: np.ndarray) -> np.ndarray:
        words = self.words.take(hashes.view(np.int64) & (len(self.words) - 1))
        indices = np.flatnonzero(words != 0)
        for shift in self.SHIFTS:
            indices = indices[
                words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices
