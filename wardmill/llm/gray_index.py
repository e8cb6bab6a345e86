"""A hierarchical index over 64-bit codes in Gray order, for joins on Hamming distance.

Neighbours in Gray order share most of their leading bits. Each index node stores the bits common to all codes
in its subtree as a mask and a pattern, so one comparison can prune the whole subtree (Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

Spark sorts the codes and splits them into pages. The levels above the pages are DataFrames that Spark traverses
to find candidate page pairs; the levels within a page are arrays in the task that searches it.

To keep searches local, the index is built once per *view*. If codes are split into ``d + n`` blocks, two codes that
differ in at most ``d`` bits must match on ``n`` whole blocks. A view is a bit mask selecting ``n`` blocks. It only
searches for pairs that match on those blocks, which fall in the same *bucket* of its sort order.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardmill.llm.arrays import is_run_start
from wardmill.llm.components import DisjointSets
from wardmill.llm.texts import rebatch, map_batches
from wardmill.operators.sizing import shuffle_partitions
from wardmill.sources.workspace import materialize

PAGE_SIZE = 8192

_FAN_OUT = 4
_PAGE_FAN_OUT = 16
_FRONTIER_SIZE = 1 << 14
_MAX_VIEWS = 64
_TARGET_BUCKET = 1024


@dataclass(frozen=True)
class _Level:
    """One tree level. Each node stores the bits common to its codes that no ancestor already covers."""

    masks: np.ndarray
    patterns: np.ndarray


class GrayTree:
    """In-memory index for one page. Level 0 holds each code's residual bits, and the last level is the root."""

    def __init__(self, codes: np.ndarray):
        self._levels = []
        and_bits = or_bits = codes
        common_mask = ~np.zeros_like(codes)
        while len(common_mask) > 1:
            starts = np.arange(0, len(common_mask), _FAN_OUT)
            parent_and = np.bitwise_and.reduceat(and_bits, starts)
            parent_or = np.bitwise_or.reduceat(or_bits, starts)
            parent_mask = ~(parent_and ^ parent_or)
            self._levels.append(
                _Level(
                    common_mask & ~parent_mask.repeat(_FAN_OUT)[: len(common_mask)],
                    and_bits,
                )
            )
            and_bits = parent_and
            or_bits = parent_or
            common_mask = parent_mask
        self._levels.append(_Level(common_mask, and_bits))

    def search(
        self, queries: np.ndarray, max_distance: int, view: int = 0, own: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of query and code indices for pairs within ``max_distance`` that match on ``view``.

        Set ``own`` for a self-join: the queries are the indexed codes, and each is compared only with later ones.
        """
        zeros = np.zeros(len(queries), np.int64)
        stack = [
            (
                len(self._levels) - 1,
                np.arange(len(queries)),
                zeros,
                zeros.astype(np.uint8),
            )
        ]
        while stack:
            height, query_idx, node_idx, distance = stack.pop()
            level = self._levels[height]
            diff_bits = (queries[query_idx] ^ level.patterns[node_idx]) & level.masks[
                node_idx
            ]
            distance = distance + np.bitwise_count(diff_bits)
            is_candidate = (distance <= max_distance) & (
                diff_bits & np.uint64(view) == 0
            )
            if own:
                is_candidate &= (node_idx + 1) * _FAN_OUT**height > query_idx + 1
            query_idx = query_idx[is_candidate]
            node_idx = node_idx[is_candidate]
            distance = distance[is_candidate]
            if height == 0:
                yield query_idx, node_idx
                continue
            for start in range(0, len(node_idx), _FRONTIER_SIZE):
                children = (
                    node_idx[start : start + _FRONTIER_SIZE, None] * _FAN_OUT
                    + np.arange(_FAN_OUT)
                ).ravel()
                valid_idx = np.flatnonzero(
                    children < len(self._levels[height - 1].masks)
                )
                parent_idx = start + valid_idx // _FAN_OUT
                stack.append(
                    (
                        height - 1,
                        query_idx[parent_idx],
                        children[valid_idx],
                        distance[parent_idx],
                    )
                )


def gray_rank(code: Column) -> Column:
    """Return a bigint's rank in the reflected Gray sequence, offset so that it sorts correctly as a signed integer."""
    shifts = F.array(*map(F.lit, (1, 2, 4, 8, 16, 32)))
    rank = F.aggregate(
        shifts,
        code,
        lambda acc, shift: acc.bitwiseXOR(
            F.call_function("shiftrightunsigned", acc, shift)
        ),
    )
    return rank.bitwiseXOR(F.lit(-(1 << 63)))


def choose_view_masks(n_codes: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two codes within ``max_distance`` match on at least one.

    Larger inputs get more views and finer buckets.
    """
    blocks_per_view = 1
    while (
        n_codes >> (64 * blocks_per_view // (max_distance + blocks_per_view))
        > _TARGET_BUCKET
        and math.comb(max_distance + blocks_per_view + 1, max_distance) <= _MAX_VIEWS
    ):
        blocks_per_view += 1
    n_blocks = max_distance + blocks_per_view
    bounds = [64 * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    return [sum(subset) for subset in combinations(block_masks, blocks_per_view)]


def find_spanning_edges(
    codes: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return spanning edges between the distinct bigints in ``code``.

    The edges give the same connected components as all pairs within ``max_distance`` bits would. Each page pair
    emits a spanning forest instead of every matching pair, so a dense cluster costs about one edge per code.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63.")
    views = np.array(choose_view_masks(codes.count(), max_distance), np.uint64).view(
        np.int64
    )
    pages = materialize(_build_pages(codes, views, page_size))
    pairs = pages.select("view", "codes")
    if (candidates := _find_candidate_page_pairs(pages, max_distance)) is not None:
        left_pages = pages.select(F.col("page").alias("one"), "codes")
        right_pages = pages.select(
            F.col("page").alias("other"), F.col("codes").alias("queries")
        )
        joined = (
            candidates.join(left_pages, "one")
            .join(right_pages, "other")
            .select("view", "codes", "queries")
        )
        repartitioned = joined.repartition(
            shuffle_partitions(codes.sparkSession), F.xxhash64("codes", "queries")
        )
        pairs = pairs.unionByName(repartitioned, allowMissingColumns=True)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for pair in batch.to_pylist():
                yield _link_pages(max_distance=max_distance, **pair)

    return map_batches(pairs, "code long, linked_code long", search)


def _link_pages(
    view: int, codes: bytes, max_distance: int, queries: bytes | None = None
) -> tuple:
    all_codes = np.frombuffer(codes + (queries or b""), "<u8")
    indexed_codes = all_codes[: len(codes) // 8]
    query_offset = len(indexed_codes) if queries else 0
    components = DisjointSets(len(all_codes))
    for query_idx, match_idx in GrayTree(indexed_codes).search(
        all_codes[query_offset:], max_distance, view % 2**64, own=not queries
    ):
        components.join(query_offset + query_idx, match_idx)
    return components.stars(all_codes.view(np.int64))


def _build_pages(codes: DataFrame, views: np.ndarray, page_size: int) -> DataFrame:
    """Sort each view's codes and split them into pages. A bucket that may cross a batch boundary gets its own page."""

    def split_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in rebatch(batches, page_size):
            view, code = (column.to_numpy() for column in chunk.columns)
            bucket_starts = np.flatnonzero(
                is_run_start(view) | is_run_start(code & view)
            )
            starts = np.unique(
                [
                    *np.flatnonzero(is_run_start(view)),
                    *bucket_starts[:2],
                    bucket_starts[-1],
                ]
            )
            page_bytes = [
                page.astype("<i8").tobytes() for page in np.split(code, starts[1:])
            ]
            and_bits = np.bitwise_and.reduceat(code, starts)
            or_bits = np.bitwise_or.reduceat(code, starts)
            yield view[starts], (code & view)[starts], and_bits, or_bits, page_bytes

    sort_keys = ["view", F.col("code").bitwiseAND(F.col("view")), "rank"]
    entries = codes.withColumn("rank", gray_rank(F.col("code"))).withColumn(
        "view", F.explode(F.lit(views))
    )
    ordered = entries.repartitionByRange(
        shuffle_partitions(codes.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    schema = "view long, bucket long, in_all long, in_any long, codes binary"
    return map_batches(ordered.select("view", "code"), schema, split_pages).withColumn(
        "page", F.monotonically_increasing_id()
    )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame | None:
    """Return pairs of distinct pages not pruned by the upper index levels, or None if no bucket has multiple pages."""
    bucket_keys = ["view", "bucket"]
    bucket_window = Window.partitionBy(*bucket_keys)
    numbered = pages.drop("codes").withColumns(
        {
            "place": F.row_number().over(bucket_window.orderBy("page")) - 1,
            "n_pages": F.count("*").over(bucket_window),
        }
    )
    leaves = materialize(numbered.filter(F.col("n_pages") > 1))
    max_pages = leaves.agg(F.max("n_pages")).first()[0]
    if max_pages is None:
        return None

    pairs = leaves.filter(F.col("place") == 0).select(
        *bucket_keys, F.lit(0).alias("one"), F.lit(0).alias("other")
    )
    spans = [
        _PAGE_FAN_OUT**height
        for height in range(max_pages.bit_length())
        if _PAGE_FAN_OUT**height < max_pages
    ]
    for span in reversed(spans):
        children = _group_nodes_by_parent(leaves, bucket_keys, span)
        for side in ("one", "other"):
            joined = pairs.join(
                children.withColumnRenamed("parent", side), [*bucket_keys, side]
            )
            pairs = joined.withColumn(side, F.explode("children")).drop("children")
        diff_bits = F.expr("(one.pattern ^ other.pattern) & one.mask & other.mask")
        pairs = pairs.filter(
            (F.col("one.node") <= F.col("other.node"))
            & (F.bit_count(diff_bits) <= max_distance)
        )
        pairs = pairs.select(
            *bucket_keys,
            F.col("one.node").alias("one"),
            F.col("other.node").alias("other"),
        )
    return pairs.filter(F.col("one") != F.col("other"))


def _group_nodes_by_parent(
    leaves: DataFrame, bucket_keys: list[str], span: int
) -> DataFrame:
    """Build nodes covering ``span`` pages each and group them by parent. Leaf nodes are identified by page id."""
    node = F.col("page") if span == 1 else F.expr(f"place div {span}")
    parent = F.expr(f"place div {span * _PAGE_FAN_OUT}")
    nodes = leaves.groupBy(
        *bucket_keys, parent.alias("parent"), node.alias("node")
    ).agg(
        F.bit_and("in_all").alias("pattern"),
        F.expr("~(bit_and(in_all) ^ bit_or(in_any))").alias("mask"),
    )
    return nodes.groupBy(*bucket_keys, "parent").agg(
        F.collect_list(F.struct("node", "pattern", "mask")).alias("children")
    )
