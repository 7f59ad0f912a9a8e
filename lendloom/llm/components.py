"""Distributed connected components for graphs too large for one machine.

Each iteration hooks every node to its smallest neighbour, applies one step of pointer jumping, and
redirects all other edges to their endpoints' parents (Liu and Tarjan, "Simple Concurrent Labeling
Algorithms for Connected Components", 2019). The edge count never grows. Edges are also contracted
locally within each partition, so most graphs converge in one or two iterations.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from lendloom.llm.batches import Batches, map_batches
from lendloom.llm.staging import staged, stage_with_aggregate

EDGE_SCHEMA = "node bigint, parent bigint"

_EDGE_BUFFER_SIZE = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node connected to a smaller one, directly or transitively.

    ``edges`` has the columns in ``EDGE_SCHEMA`` and is treated as undirected. The root is the
    smallest node in a component. Minima are aggregated before the shuffle, and joins skewed by a
    hot root can be split.
    """
    edges = staged(
        map_batches(
            edges.select("node", "parent").distinct(), _contract_edges, EDGE_SCHEMA
        )
    )
    while True:
        min_neighbors = staged(edges.groupBy("node").agg(F.min("parent").alias("hook")))
        grandparents = min_neighbors.select(
            col("node").alias("parent"), col("hook").alias("above")
        )
        min_neighbor = col("hook")
        new_parent = coalesce("above", "parent")
        is_min_edge = col("parent") == min_neighbor
        updated_edges = (
            edges.join(min_neighbors, "node")
            .join(grandparents, "parent", "left")
            .select(
                when(is_min_edge, col("node")).otherwise(min_neighbor).alias("node"),
                new_parent.alias("parent"),
                (is_min_edge & (new_parent == min_neighbor)).alias("settled"),
            )
        )
        updated_edges, n_changed = stage_with_aggregate(
            updated_edges, count_if(~col("settled"))
        )
        if not n_changed:
            return min_neighbors.withColumnRenamed("hook", "root")
        edges = map_batches(updated_edges.drop("settled"), _contract_edges, EDGE_SCHEMA)


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``smallest_id`` in the component of each ``node``."""
    node_roots = nodes.join(connected_components(edges), "node", "left")
    node_roots = staged(node_roots.withColumn("root", coalesce("root", "node")))
    component_ids = staged(
        node_roots.groupBy("root").agg(F.min("smallest_id").alias("component_id"))
    )
    return node_roots.join(component_ids, "root").drop("root")


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the graph to one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


class EdgeBuffer:
    """Buffers edges and contracts them periodically, so memory scales with nodes, not edges."""

    def __init__(self) -> None:
        self._parts = [np.empty((2, 0), np.int64)]
        self._fresh = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add edges between corresponding nodes in ``left`` and ``right``."""
        self._parts.append(np.stack([left, right]))
        self._fresh += len(left)
        if self._fresh > _EDGE_BUFFER_SIZE:
            self._parts, self._fresh = [np.stack(self.spanning())], 0

    def spanning(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the result of ``compute_spanning_edges`` for all edges added so far."""
        return compute_spanning_edges(*np.concatenate(self._parts, axis=1))


def _contract_edges(batches: Batches) -> Iterator[tuple]:
    edge_buffer, n_buffered = EdgeBuffer(), 0
    for batch in batches:
        edge_buffer.add(batch["node"].to_numpy(), batch["parent"].to_numpy())
        n_buffered += len(batch)
        if n_buffered >= _EDGE_BUFFER_SIZE:
            yield edge_buffer.spanning()
            edge_buffer, n_buffered = EdgeBuffer(), 0
    yield edge_buffer.spanning()
