"""Connected components by randomized contraction (Boegeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the neighbour with the lowest hash, itself included. The
graph shrinks by a constant fraction in expectation regardless of its shape, so a chain of a million
nodes takes a few dozen iterations rather than a million. The edges of high-degree nodes are
partially aggregated before each shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.operators.joins import join_lookup
from logferry.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` with its `component`, given undirected edges `a`-`b`.

    The component label is one of its nodes. Nodes that only have self-loops are excluded.
    """
    merge_history = []
    edges = materialize(_normalize_edges(edges), "edges")
    while not edges.isEmpty():
        targets = materialize(
            _find_merge_targets(edges, seed=len(merge_history)), "merges"
        )
        contracted = _relabel(_relabel(edges, "a", targets), "b", targets)
        edges = materialize(_normalize_edges(contracted), "edges")
        merge_history.append(targets)

    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    for previous_targets in reversed(merge_history):
        labels = materialize(_relabel(previous_targets, "component", labels), "labels")
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order each edge's endpoints and deduplicate the edges."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*hashed_nodes).alias("best")
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component label, leaving unlabelled nodes unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = join_lookup(rows, lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*rows.columns)
