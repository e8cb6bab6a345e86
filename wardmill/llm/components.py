"""Connected components for graphs too large for one machine, with high-degree nodes too large for one task.

Iterations alternate the small-star and large-star operations of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The small-star step also runs a local union-find in each task, which eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardmill.llm.texts import rebatch, map_batches
from wardmill.operators.joins import lookup_join
from wardmill.sources.workspace import materialize


class DisjointSets:
    """Vectorized union-find over ``0 .. size - 1``. Each set's root is its smallest member."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def stars(self, node_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the node ids of all non-root members and the node ids of their roots."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(node_ids)))
        return node_ids[non_roots], node_ids[self.roots[non_roots]]


def connected_components(
    edges: DataFrame, edges_in_memory: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` holds undirected edges as two bigint columns. Root nodes get no output row of their own. Each task
    processes ``edges_in_memory`` edges at a time.
    """
    left, right = edges.columns
    directed_edges = edges.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("root")
    )
    while True:
        star_edges = materialize(
            _link_to_min_neighbour(directed_edges, edges_in_memory)
        )
        unconverged = materialize(_find_unconverged_nodes(star_edges))
        if unconverged.count() == 0:
            return star_edges
        with_next_root = lookup_join(star_edges, unconverged, ["root"], "left")
        directed_edges = with_next_root.select(
            "node", F.coalesce("next_root", "root").alias("root")
        )


def _link_to_min_neighbour(
    directed_edges: DataFrame, edges_in_memory: int
) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them (the small-star operation)."""

    def merge_components(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        # The last node's edges may continue in the next batch, so carry its result over to merge with them.
        carryover = np.empty((2, 0), np.int64)
        for batch in rebatch(batches, edges_in_memory):
            endpoints = np.hstack(
                [carryover, [column.to_numpy() for column in batch.columns]]
            )
            node_ids, local_indices = np.unique(endpoints, return_inverse=True)
            union_find = DisjointSets(len(node_ids))
            union_find.join(*local_indices.reshape(2, -1))
            star_edges = np.array(union_find.stars(node_ids))
            carryover = star_edges[:, -1:]
            yield star_edges[:, :-1]
        yield carryover

    return map_batches(
        directed_edges.repartition("node").sortWithinPartitions("node"),
        "node long, root long",
        merge_components,
    )


def _find_unconverged_nodes(star_edges: DataFrame) -> DataFrame:
    """Return the nodes that have multiple roots or are both a child and a root, each with its smallest root."""
    roles = star_edges.select(
        F.col("node").alias("root"), F.col("root").alias("next_root")
    ).unionByName(star_edges.select("root"), allowMissingColumns=True)
    n_roles = F.count("next_root") + F.max(F.isnull("next_root").cast("int"))
    role_counts = roles.groupBy("root").agg(
        n_roles.alias("n_roles"), F.min("next_root").alias("least")
    )
    return role_counts.filter(F.col("n_roles") > 1).select(
        "root", F.col("least").alias("next_root")
    )
