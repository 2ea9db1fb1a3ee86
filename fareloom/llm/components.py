"""Distributed connected components for graphs that are too large for one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.llm.batches import rebatch_by_key
from fareloom.llm.columns import join_lookup_table
from fareloom.sources.files import StoragePath
from fareloom.sources.scratch import materialize

EDGE_SCHEMA = "node bigint, parent bigint"


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each node to its component's minimum node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    non_root = nodes != nodes[root]
    return pa.record_batch({"node": nodes[non_root], "parent": nodes[root[non_root]]})


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, ["node"]):
        yield to_star_edges(batch["node"].to_numpy(), batch["parent"].to_numpy())


def connected_components(edges: DataFrame, scratch: StoragePath) -> DataFrame:
    """Return every endpoint of the ``(node, parent)`` edges as ``node``, with its component's minimum as ``root``.

    Two steps alternate until every component is a star: a node's parents are linked to the smallest of
    them, and each edge is redirected to its parent's smallest parent (pointer jumping). The number of
    iterations is logarithmic in the component's diameter. A node's incoming edges are never collected in
    one task, so a huge component stays distributed. Each iteration is materialized under ``scratch``.
    """
    while True:
        merged = (
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_merge_batches, EDGE_SCHEMA)
        )
        star_edges = materialize(merged, scratch)
        # Add a self-loop for each parent, so one that is not yet a root has at least two distinct parents.
        edges_by_node = star_edges.union(star_edges.select("parent", "parent")).groupBy(
            "node"
        )
        parent_bounds = materialize(
            edges_by_node.agg(
                F.min("parent").alias("root"), F.max("parent").alias("highest")
            ),
            scratch,
        )
        if parent_bounds.filter(F.col("root") != F.col("highest")).isEmpty():
            return parent_bounds.select("node", "root")
        parent_roots = parent_bounds.select(F.col("node").alias("parent"), "root")
        edges = join_lookup_table(star_edges, parent_roots, ["parent"]).select(
            "node", F.col("root").alias("parent")
        )
