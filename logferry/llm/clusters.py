"""Connected components for graphs of duplicates, which are mostly stars and small cliques.

Edges are range-partitioned into bounded tasks, and each task contracts its local components. Nodes
shared between partitions link those components, forming the smaller graph for the next iteration.
High-degree nodes span as many partitions as needed, and long chains shrink by a fraction each time.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.llm.words import hash_ngrams
from logferry.operators.joins import broadcast_if_small, join_lookup
from logferry.operators.ordered import get_slice_rows
from logferry.sources.scratch import materialize

_SLICES_PER_TASK = (
    8  # An edge is only two integers, so each task can hold several slices.
)


def label_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with a representative node as its `component`."""
    edges_per_task = _SLICES_PER_TASK * get_slice_rows(edges)
    edges = materialize(edges.select("a", "b"), "edges")
    parent_levels = []
    while (n_tasks := math.ceil(edges.count() / edges_per_task)) > 1:
        star_edges = _contract_edges(
            edges.repartitionByRange(n_tasks, "a", "b"), seed=len(parent_levels)
        )
        min_parents = star_edges.groupBy("node").agg(F.min("component").alias("a"))
        parent_levels.append(materialize(min_parents, "parents"))
        component_edges = star_edges.join(parent_levels[-1], "node").select(
            "a", F.col("component").alias("b")
        )
        edges = materialize(
            component_edges.filter(F.col("a") != F.col("b")).distinct(), "edges"
        )

    labels = _contract_edges(edges.coalesce(1), seed=len(parent_levels))
    for parents in reversed(parent_levels):
        parent_labels = join_lookup(
            parents, labels.withColumnRenamed("node", "a"), "a", "left", "node"
        )
        node_labels = parent_labels.select(
            "node", F.coalesce("component", "a").alias("component")
        )
        labels = materialize(node_labels, "components")
    return labels


def with_component_ids(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a `component_id` column: the minimum `first_id` in each node's component."""
    labeled_nodes = nodes.select("node", "first_id").join(
        broadcast_if_small(labels), "node"
    )
    min_ids = labeled_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels_with_ids = join_lookup(
        labels, materialize(min_ids, "smallest"), "component", salt_by="node"
    )
    joined = nodes.join(broadcast_if_small(labels_with_ids), "node", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "first_id"))


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge edges in place into a union-find forest mapping each index to its component's minimum."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    star_edges = edges.mapInArrow(
        partial(_build_local_star_edges, seed), "node bigint, component bigint"
    )
    return materialize(star_edges, "stars")


def _build_local_star_edges(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label each component in a partition with a pseudorandom member, reseeded every iteration."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, indices = np.unique(np.hstack(endpoints).ravel(), return_inverse=True)
    permutation = np.argsort(
        hash_ngrams(hash_ngrams(nodes.view(np.uint64), 1) + np.uint64(seed), 1)
    )
    roots = np.arange(len(nodes))
    union_edges(roots, *np.argsort(permutation)[indices].reshape(2, -1))
    yield pa.record_batch(
        {"node": nodes[permutation], "component": nodes[permutation][roots]}
    )
