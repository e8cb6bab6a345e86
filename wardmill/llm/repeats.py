"""Exact substring deduplication with sharded suffix arrays.

A *window* is a ``min_bytes``-byte substring of one text. The corpus is too large for a single suffix array, so
windows are partitioned such that identical windows always land in the same shard:

1. A window's *anchor* (minimizer) is the minimum hash of its substrings of a fixed, shorter length. Consecutive
   windows with the same anchor form a *run*. If an anchor occurs once, its windows are unique and are pruned.
2. Runs with a rare anchor are sharded by the location of the anchor's first occurrence. The runs of a long
   duplicated passage therefore land in the same shard, where they are merged again.
3. Runs with a frequent anchor are deduplicated first: identical runs are marked as repeated, and only one
   representative is sent on for comparison with the remaining runs.
4. If an anchor is too frequent for one shard, its remaining runs are reprocessed with longer, more selective
   anchors. The final anchors are whole windows, so the loop terminates and no shard grows with the corpus.

Within a shard, a window is repeated if it shares a ``min_bytes`` prefix with a neighbour in the suffix array.

The same algorithm finds word n-grams shared between rows. It then operates on 64-bit word hashes instead of
bytes, and windows are deduplicated within each text, so every match comes from another row.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wardmill.llm.arrays import (
    RollingHash,
    is_run_start,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from wardmill.llm.suffix_array import permuted_lcp, suffix_array
from wardmill.llm.texts import (
    BLANKS,
    DOCUMENT_KEY,
    Texts,
    document_key,
    map_batches,
    get_packed_column,
    pack_columns,
    iter_rows,
    split_batches,
    unpack_columns,
)
from wardmill.operators.joins import lookup_join
from wardmill.operators.sizing import shuffle_partitions, repartition_small_scan
from wardmill.sources.workspace import materialize, materialize_result

MIN_BYTES = 400
SHARED_WORDS = 51

_REGION_KEY = [*DOCUMENT_KEY, "offset"]
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(BLANKS))


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. They bound per-task memory and do not affect the result.

    Long texts are split into regions of ``region_windows`` windows. An anchor with at most ``rare_runs`` runs is
    rare, and one with more than ``shard_runs`` is too frequent for a single shard. Small shards are batched into
    one suffix array over about ``array_bytes`` bytes.
    """

    region_windows: int = 1 << 18
    rare_runs: int = 32
    shard_runs: int = 1024
    array_bytes: int = 1 << 19


def with_repeated_spans(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_bytes: int = MIN_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
    shared_words: int | None = None,
) -> DataFrame:
    """Add ``removed`` (the maximal byte ranges covered by repeated windows) and ``kept`` (the remaining bytes).

    A window is repeated if it also occurs at any other position in any row. All occurrences are removed, so
    duplicate rows lose their entire text unless it is shorter than a window. Windows never cross text boundaries.
    Null text is treated as empty, and ids may be null or duplicated. ``kept`` is binary because a range may end
    inside a multi-byte character.

    Setting ``shared_words`` also adds ``shared``: the maximal zero-based word ranges covered by n-grams of that
    many words that also occur in another row, regardless of byte length. Words are split on ASCII whitespace. An
    n-gram repeated within a text is reported at its first occurrence. This option removes no additional text.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    if shared_words is not None and shared_words < 1:
        raise ValueError("shared_words must be positive.")
    packed = pack_columns(docs, **document_key(doc_id, text))
    text_bytes = F.coalesce(get_packed_column(docs, text).cast("binary"), F.lit(b""))

    def find_spans(
        name: str, split_regions: Callable[..., DataFrame], width: int, unit: type
    ) -> DataFrame:
        texts = repartition_small_scan(
            packed.select(*DOCUMENT_KEY, text_bytes.alias("data"))
        )
        regions = split_regions(texts, width, sharding)
        spans = reduce(
            DataFrame.union, _spans_by_anchor_length(regions, width, unit, sharding)
        )
        grouped = spans.groupBy(*DOCUMENT_KEY).agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
        )
        return map_batches(
            grouped,
            f"id_hash long, text_hash long, {name} {_SPANS_TYPE}",
            _merge_overlaps,
        )

    searches = {"removed": (_split_into_regions, min_bytes, np.uint8)}
    if shared_words is not None:
        searches["shared"] = (_split_into_word_regions, shared_words, np.uint64)
    joined = packed
    for name, args in searches.items():
        joined = joined.join(
            materialize_result(docs.sparkSession, partial(find_spans, name, *args)),
            DOCUMENT_KEY,
            "left",
        )
    span_columns = {
        name: F.coalesce(name, F.array().cast(_SPANS_TYPE)) for name in searches
    }
    return unpack_columns(
        joined,
        docs,
        **span_columns,
        kept=_remove_spans(text_bytes, span_columns["removed"]),
    )


def drop_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Remove the spans found by ``with_repeated_spans`` from each text, replacing partial characters with U+FFFD."""
    with_spans = with_repeated_spans(
        pack_columns(docs, doc_id=F.col(doc_id), text=F.col(text)), **options
    )
    deduped_text = F.when(
        F.col("text").isNotNull(), F.make_valid_utf8(F.col("kept").cast("string"))
    )
    return unpack_columns(with_spans, docs, **{text: deduped_text})


def _remove_spans(data: Column, spans: Column) -> Column:
    gap_starts = F.concat(F.array(F.lit(0)), spans["end"])
    gap_ends = F.concat(spans["start"], F.array(F.length(data)))

    def extract_gaps(value: Column) -> Column:
        return F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: value.substr(start + 1, end - start).cast("string"),
        )

    # Bind the bytes to a lambda variable so they are copied out of the row once rather than once per gap.
    return F.concat_ws("", F.transform(F.array(data), extract_gaps)[0]).cast("binary")


def _split_into_regions(
    texts: DataFrame, width: int, sharding: ShardingConfig
) -> DataFrame:
    """Split texts into overlapping regions such that each window lies in exactly one region."""
    step = sharding.region_windows
    offsets = F.explode(F.sequence(F.lit(0), F.length("data") - width, F.lit(step)))
    regions = texts.filter(F.length("data") >= width).withColumn("offset", offsets)
    return regions.select(
        *_REGION_KEY,
        F.substring("data", F.col("offset") + 1, F.lit(step + width - 1)).alias("data"),
    )


def _split_into_word_regions(
    texts: DataFrame, width: int, sharding: ShardingConfig
) -> DataFrame:
    """Split texts into overlapping regions of word hashes, keeping only each window's first occurrence per text."""

    def build_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches, "data"):
            words = Texts.joined(map(_hash_words, Texts.of(batch["data"]).parts()))
            n_windows = np.maximum(np.diff(words.offsets) - width + 1, 0)
            starts = concat_ranges(words.offsets[:-1], n_windows)
            rows = offsets_to_segment_ids(lengths_to_offsets(n_windows))
            hashes = RollingHash(words.units).windows(width)[starts] ^ mix64(
                rows.astype(np.uint64)
            )
            order = hashes.argsort()
            first_idx = np.minimum.reduceat(
                order, np.flatnonzero(is_run_start(hashes[order]))
            )

            region_ids = np.zeros(len(words.units), np.int32)
            region_ids[starts[first_idx]] = (starts - words.offsets[rows])[
                first_idx
            ] // sharding.region_windows + 1
            regions = words.runs(region_ids)
            region_rows = offsets_to_segment_ids(regions.offsets)
            data = [
                words.units[start : end + width - 1].tobytes()
                for start, end in zip(regions.starts, regions.ends)
            ]
            key = (batch[name].to_numpy()[region_rows] for name in DOCUMENT_KEY)
            yield *key, regions.starts - words.offsets[region_rows], data

    return map_batches(
        texts, "id_hash long, text_hash long, offset int, data binary", build_regions
    )


def _hash_words(texts: Texts) -> Texts:
    words = texts.runs(_IS_WORD_BYTE.take(texts.units))
    hashes = mix64(RollingHash(texts.units).slices(words.starts, words.ends))
    # Mix in the word length, because the polynomial hash ignores trailing zero bytes.
    return Texts(
        mix64(hashes + (words.ends - words.starts).astype(np.uint64)), words.offsets
    )


def _view_as_dtype(data: pa.Array, unit: type) -> Texts:
    texts = Texts.of(data)
    return Texts(texts.units.view(unit), texts.offsets // np.dtype(unit).itemsize)


def _spans_by_anchor_length(
    regions: DataFrame, width: int, unit: type, sharding: ShardingConfig
) -> Iterator[DataFrame]:
    """Yield DataFrames of repeated spans. ``choices`` is the number of candidate anchor substrings per window."""
    n_partitions = shuffle_partitions(regions.sparkSession)
    choices = max(width * 3 // 4, 1)
    while True:
        runs = _find_shared_runs(regions, width, unit, choices)
        frequent_runs = runs.filter(F.col("n_runs") > sharding.rare_runs)
        distinct_runs = materialize(
            frequent_runs.groupBy("anchor", "n_runs", "digest").agg(
                F.count("*").alias("n_copies"),
                F.min(F.struct(*_REGION_KEY, "start", "end")).alias("run"),
            )
        )
        duplicate_digests = distinct_runs.filter(F.col("n_copies") > 1).select("digest")
        yield lookup_join(frequent_runs, duplicate_digests, ["digest"]).select(
            *DOCUMENT_KEY, "start", "end"
        )

        fits_in_shard = (F.col("n_runs") <= sharding.shard_runs) | F.lit(choices == 1)
        rare_runs = runs.filter(F.col("n_runs") <= sharding.rare_runs).select(
            *_REGION_KEY, "start", "end", "shard"
        )
        routed = rare_runs.union(
            distinct_runs.select("run.*", F.when(fits_in_shard, F.col("anchor")))
        )
        segments = materialize_result(
            regions.sparkSession,
            partial(_extract_segments, regions, routed, width, unit),
        )
        shards = (
            segments.filter(F.col("shard").isNotNull())
            .repartition(n_partitions, "shard")
            .sortWithinPartitions("shard")
        )
        search = partial(
            _search_shards, width=width, unit=unit, array_bytes=sharding.array_bytes
        )
        yield map_batches(
            shards, "id_hash long, text_hash long, start int, end int", search
        )

        if distinct_runs.filter(~fits_in_shard).count() == 0:
            return
        regions = materialize(
            segments.filter(F.col("shard").isNull()).drop("shard").distinct()
        )
        choices = max(choices // 16, 1)


def _find_shared_runs(
    regions: DataFrame, width: int, unit: type, choices: int
) -> DataFrame:
    """Return runs that share an anchor, along with the anchor's run count and the shard of its first run."""

    def build() -> DataFrame:
        schema = "id_hash long, text_hash long, offset int, start int, end int, anchor long, digest binary"
        runs = materialize(
            map_batches(
                regions,
                schema,
                partial(_find_runs, width=width, unit=unit, choices=choices),
            )
        )
        locality_key = F.xxhash64(*DOCUMENT_KEY).bitwiseXOR(
            F.expr(f"start div {32 * width}")
        )
        anchors = runs.groupBy("anchor").agg(
            F.count("*").alias("n_runs"), F.min(locality_key).alias("shard")
        )
        return lookup_join(runs, anchors.filter(F.col("n_runs") > 1), ["anchor"])

    return materialize_result(regions.sparkSession, build)


def _find_runs(
    batches: Iterator[pa.RecordBatch], width: int, unit: type, choices: int
) -> Iterator[tuple]:
    for batch in split_batches(batches, "data"):
        regions = _view_as_dtype(batch["data"], unit)
        region_idx, starts, ends, anchors = _anchor_runs(regions, width, choices)
        data = regions.units.data
        digests = [
            xxh3_128_digest(data[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        *key, offset = (batch[name].to_numpy()[region_idx] for name in _REGION_KEY)
        shift = offset - regions.offsets[region_idx]
        yield *key, offset, starts + shift, ends + shift, anchors.view(
            np.int64
        ), digests


def _anchor_runs(regions: Texts, width: int, choices: int) -> tuple[np.ndarray, ...]:
    """Return the region index, start, end and anchor of each run."""
    hashes = anchors = RollingHash(regions.units).windows(width - choices + 1)
    n_covered = 1
    while n_covered < choices:
        step = min(n_covered, choices - n_covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        n_covered = n_covered + step

    is_break = np.append(is_run_start(anchors), True)
    is_break[regions.offsets[:-1]] = is_break[regions.offsets[1:] - width + 1] = True
    # In periodic text, successive identical substrings give the same anchor, so windows may repeat within a run.
    # Split the run there so the anchor counts as shared. Splitting once per window length keeps runs few and short.
    bounds = np.flatnonzero(
        is_break | np.append(False, hashes[: len(anchors)] == anchors)
    )
    after_break = np.append(True, is_break[bounds[:-1]])
    bounds = bounds[is_break[bounds] | after_break | is_run_start(bounds // width)]

    starts, ends = bounds[:-1], bounds[1:] + width - 1
    region_idx = np.searchsorted(regions.offsets, starts, "right") - 1
    in_region = ends <= regions.offsets[region_idx + 1]
    return (
        region_idx[in_region],
        starts[in_region],
        ends[in_region],
        anchors[starts[in_region]],
    )


def _extract_segments(
    regions: DataFrame, routed: DataFrame, width: int, unit: type
) -> DataFrame:
    """Extract the bytes of the routed runs, merging adjacent runs assigned to the same shard into one segment."""

    def slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches, "data"):
            region_idx = pc.list_parent_indices(batch["runs"]).to_numpy()
            starts, ends, shards = batch["runs"].flatten().flatten()
            starts, ends = starts.to_numpy(), ends.to_numpy()
            is_start = is_run_start(region_idx) | is_run_start(
                shards.dictionary_encode("encode").indices.to_numpy()
            )
            is_start[1:] |= starts[1:] != ends[:-1] - width + 1
            region_idx, starts, ends = (
                region_idx[is_start],
                starts[is_start],
                ends[np.roll(is_start, -1)],
            )
            *key, offset = (batch[name].to_numpy()[region_idx] for name in _REGION_KEY)
            texts = _view_as_dtype(batch["data"], unit)
            shift, data = texts.offsets[region_idx] - offset, texts.units.data
            segments = [
                bytes(data[start:end])
                for start, end in zip(
                    (starts + shift).tolist(), (ends + shift).tolist()
                )
            ]
            yield shards.filter(is_start), *key, starts, segments

    runs = F.sort_array(F.collect_set(F.struct("start", "end", "shard"))).alias("runs")
    # Only duplicate rows can skew the join key, which does not justify a sampling scan. AQE splits skewed partitions.
    joined = regions.join(
        materialize(routed.groupBy(*_REGION_KEY).agg(runs)), _REGION_KEY
    )
    return map_batches(
        joined,
        "shard long, id_hash long, text_hash long, offset int, data binary",
        slice_segments,
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], width: int, unit: type, array_bytes: int
) -> Iterator[tuple]:
    segments, buffered_bytes = [], 0
    for _, shard_rows in groupby(iter_rows(batches), key=itemgetter(0)):
        # Identical segments come from duplicate rows. Two copies are enough to detect the repeat.
        for segment, n_copies in Counter(shard_rows).items():
            segments += [segment] * min(n_copies, 2)
            buffered_bytes += len(segment[-1]) * min(n_copies, 2)
        if buffered_bytes >= array_bytes:
            yield _find_repeats(segments, width, unit)
            segments, buffered_bytes = [], 0
    if segments:
        yield _find_repeats(segments, width, unit)


def _find_repeats(
    segments: list[tuple], width: int, unit: type
) -> tuple[np.ndarray, ...]:
    _, id_hash, text_hash, offset, data = zip(*segments)
    # Segments with identical content are repeated in full, so the suffix array only needs one copy of each.
    encoded = pa.array(data, pa.large_binary()).dictionary_encode()
    texts = _view_as_dtype(encoded.dictionary, unit)
    content_ids = encoded.indices.to_numpy()
    ranks = (
        texts.units
        if unit is np.uint8
        else np.unique(texts.units, return_inverse=True)[1]
    )
    # End each segment with a sentinel absent from the data, so a window's match cannot cross a segment boundary.
    sentinel = int(ranks.max()) + 1
    symbols = np.insert(
        ranks.astype(np.min_scalar_type(sentinel)), texts.offsets[1:], sentinel
    )
    segment_starts = texts.offsets + np.arange(len(texts) + 1)
    previous, plcp = permuted_lcp(symbols, suffix_array(symbols))

    n_windows = np.diff(texts.offsets) - width + 1
    window_starts = concat_ranges(segment_starts[:-1], n_windows)
    match_starts = window_starts[plcp[window_starts] >= width]
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[window_starts] = np.repeat(np.bincount(content_ids) > 1, n_windows)
    is_repeated[match_starts] = is_repeated[previous[match_starts]] = True
    runs = Texts(symbols, segment_starts).runs(is_repeated)
    n_runs = np.diff(runs.offsets)[content_ids]
    run_idx = concat_ranges(runs.offsets[content_ids], n_runs)
    shift = np.repeat(offset - segment_starts[content_ids], n_runs)
    starts = runs.starts[run_idx] + shift
    ends = runs.ends[run_idx] + shift + width - 1
    return np.repeat(id_hash, n_runs), np.repeat(text_hash, n_runs), starts, ends


def _merge_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Merge each document's overlapping or adjacent spans. The spans must already be sorted."""
    for batch in batches:
        doc_idx = pc.list_parent_indices(batch["spans"]).to_numpy()
        starts, ends = (
            field.to_numpy() + (doc_idx << 32)
            for field in batch["spans"].flatten().flatten()
        )
        max_ends = np.maximum.accumulate(ends)
        is_start = np.append(True, starts[1:] > max_ends[:-1])
        fields = [
            field.astype(np.int32)
            for field in (starts[is_start], max_ends[np.roll(is_start, -1)])
        ]
        offsets = np.searchsorted(doc_idx[is_start], np.arange(len(batch) + 1)).astype(
            np.int32
        )
        spans = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["start", "end"])
        )
        yield batch["id_hash"], batch["text_hash"], spans
