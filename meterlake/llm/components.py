"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.shipping import ship_package
from meterlake.session import materialize

EDGES = "node long, root long"
_NODE_BATCH_SIZE = 1 << 20


class UnionFind:
    """Union-find over an array of node IDs, addressed by index. IDs may be repeated."""

    def __init__(self, node_ids: np.ndarray):
        self._nodes, self._node_at = np.unique(node_ids, return_inverse=True)
        self._root = np.arange(len(self._nodes))

    def link(self, left_indices: np.ndarray, right_indices: np.ndarray) -> None:
        roots = self._root[self._node_at[np.stack([left_indices, right_indices])]]
        while (roots := roots[:, roots[0] != roots[1]]).size:
            np.minimum.at(self._root, roots.max(0), roots.min(0))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents
            roots = self._root[roots]

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to the smallest node in its component."""
        roots = self._nodes[self._root]
        return pa.record_batch({"node": self._nodes, "root": roots}).filter(
            self._nodes != roots
        )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract adjacency lists into star graphs, buffering about ``_NODE_BATCH_SIZE`` nodes."""

    def build_stars(buffer: list[pa.Array]) -> pa.RecordBatch:
        lists = pa.concat_arrays(buffer)
        forest = UnionFind(lists.flatten().to_numpy())
        list_ids = pc.list_parent_indices(lists).to_numpy()
        indices = np.flatnonzero(list_ids[1:] == list_ids[:-1])
        forest.link(indices, indices + 1)
        return forest.stars()

    buffer = []
    for batch in batches:
        buffer.append(batch["linked"])
        if sum(len(lists.values) for lists in buffer) >= _NODE_BATCH_SIZE:
            yield build_stars(buffer)
            buffer = []
    if buffer:
        yield build_stars(buffer)


def connected_components(
    edges: DataFrame, edges_per_task: int = _NODE_BATCH_SIZE // 2
) -> DataFrame:
    """Map each node in the (``node``, ``root``) edges to the smallest node in its component.

    The smallest node has no row of its own. Each iteration contracts edges within each task, then
    redirects edges whose root has a smaller root itself. Adjacency lists are grouped by node, never
    by root, to avoid skew from large components. Every iteration is materialized in the shared
    folder. Larger tasks need fewer iterations, so partitions are coalesced up to ``edges_per_task``.
    """
    ship_package(edges.sparkSession)
    num_partitions = edges.count() // edges_per_task + 1
    edges = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    while True:
        linked_nodes = F.array_append(F.collect_set("root"), F.col("node")).alias(
            "linked"
        )
        adjacency_lists = (
            edges.groupBy("node").agg(linked_nodes).coalesce(num_partitions)
        )
        edges = materialize(adjacency_lists.mapInArrow(_contract, EDGES))
        endpoints = edges.selectExpr(
            "stack(2, node, root, root, cast(null as long)) as (root, above)"
        )
        role_count = F.count("above") + F.max(F.isnull("above").cast("int"))
        summary = endpoints.groupBy("root").agg(
            F.min("above").alias("above"), role_count.alias("roles")
        )
        unconverged = materialize(summary.filter(F.col("roles") > 1))
        if not unconverged.count():
            return edges
        joined = edges.join(unconverged.hint("merge"), "root", "left")
        edges = joined.select("node", F.coalesce("above", "root").alias("root"))
