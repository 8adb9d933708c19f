"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slumpcast.operators.skew import skew_join
from slumpcast.workspace import materialize

EDGE_SCHEMA = "node long, parent long"
LINKS_IN_MEMORY = 2**20


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the graph with the smallest node of its component as ``root``.

    Each edge points from a ``node`` to a smaller ``parent``; a node may have several parents. Each
    iteration reattaches children to their parent's smallest parent, then contracts the edges in
    each partition into stars (based on Kiveris et al., 2014). The number of iterations is
    logarithmic in the length of the longest path.
    """
    while True:
        edges = materialize(edges)
        parent_nodes = edges.select(F.col("parent").alias("node"))
        nodes = materialize(
            edges.unionByName(parent_nodes, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("parent").alias("lowest"), F.count("*").alias("links"))
        )
        # The graph converges to a star forest, where a node with a parent has no other edge.
        unconverged = nodes.filter(F.col("lowest").isNotNull() & (F.col("links") > 1))
        if unconverged.isEmpty():
            return nodes.select("node", F.coalesce("lowest", "node").alias("root"))
        grandparents = unconverged.select(F.col("node").alias("parent"), "lowest")
        reparented = skew_join(edges, grandparents, ["parent"], small=False).select(
            "node", F.coalesce("lowest", "parent").alias("parent")
        )
        edges = reparented.repartition("node").mapInArrow(
            _contract_partition, EDGE_SCHEMA
        )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return build_spanning_forest(
        (b["node"].to_numpy(), b["parent"].to_numpy()) for b in batches
    )


def build_spanning_forest(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Reduce an edge stream to fewer ``EDGE_SCHEMA`` edges with the same connectivity."""
    buffer, n_buffered = [], 0
    for pair in pairs:
        if len(pair[0]):
            buffer.append(np.stack(pair))
            n_buffered += len(pair[0])
        if n_buffered >= LINKS_IN_MEMORY:
            buffer = [_contract_to_stars(np.hstack(buffer))]
            n_buffered = buffer[0].shape[1]
            if n_buffered >= LINKS_IN_MEMORY // 2:
                yield pa.record_batch(list(buffer.pop()), names=["node", "parent"])
                n_buffered = 0
    if buffer:
        yield pa.record_batch(
            list(_contract_to_stars(np.hstack(buffer))), names=["node", "parent"]
        )


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Link each node in a ``(2, n)`` edge array to the smallest node of its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return np.stack([nodes[children], nodes[root[children]]])
