"""Find near-duplicate vectors with an exact tiled similarity join, pruned by principal components.

1. Identical vectors are deduplicated into one node with a row count.
2. The nodes are sorted along the first principal axis and split into blocks. Two blocks form a
   tile only if they are close enough on that axis to contain a link (a near-duplicate pair).
3. Each task projects its tile onto the principal axes and accumulates dot products, leading
   dimensions first. The remaining dimensions can add at most the product of their norms, so
   candidates that can no longer reach the threshold are pruned early.
4. Each tile returns node degrees and a spanning forest rather than all pairs.

There are no false negatives. The trade-off is that the number of tiles grows quadratically with
the number of distinct vectors, unless they are spread out along the first axis.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logferry.llm.clusters import label_components, union_edges, with_component_ids
from logferry.llm.corpus import fingerprint
from logferry.llm.matrices import as_matrix, sum_matrices
from logferry.llm.prefix_sums import prefix_sums
from logferry.operators.joins import broadcast_if_small, join_lookup
from logferry.sources.scratch import materialize

_ROUNDING_TOLERANCE = (
    1e-9  # Well above the cosine error from rotation and summation order.
)
_SUBTILE_SIZE = (
    512  # Tiles are processed in square subtiles of this size, which fit the CPU cache.
)
_STEPS_PER_UNIT = 128  # Resolution of the first-axis grid used to find the range of blocks to compare.


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, block_values: int = 2**19
) -> DataFrame:
    """Link rows whose `embedding` cosine similarity is at least `threshold`, in double precision.

    Returns each row's `vec_id`, `n_links` (number of directly linked rows), `component_id` (the
    smallest id in its connected component) and `kept` (whether it has that id). Each block holds
    `block_values` vector elements.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never
    linked; nor are vectors of different lengths. Duplicate rows link to each other and get the same
    results. A row with a null id is kept only if all ids in its component are null. Other columns
    are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("embedding").alias("embedding"),
        F.when(_is_finite_nonzero(F.col("embedding")), fingerprint("embedding")).alias(
            "digest"
        ),
    )
    distinct_vectors = (
        rows.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    node_columns = {
        "node": F.monotonically_increasing_id(),
        "width": F.size("embedding"),
    }
    nodes = materialize(distinct_vectors.withColumns(node_columns), "vectors")

    axes = vectors.sparkSession.sparkContext.broadcast(_compute_principal_axes(nodes))

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, axes.value, threshold)

    tiles = _assign_tiles(nodes, axes, threshold, block_values).groupBy(
        "width", "low", "high"
    )
    edges = materialize(
        tiles.applyInArrow(compare, "a bigint, b bigint, n bigint"), "links"
    )
    degrees = edges.groupBy(F.col("b").alias("node")).agg(F.sum("n").alias("n_others"))
    labels = label_components(edges.filter(F.col("a") != F.col("b")))
    results = with_component_ids(nodes, labels).join(
        broadcast_if_small(degrees), "node", "left"
    )
    n_links = F.zeroifnull("n_others") + F.col("copies") - 1
    linked = results.select("digest", "component_id", n_links.alias("n_links")).filter(
        "n_links > 0"
    )

    component_id = F.coalesce("component_id", "vec_id")
    joined = join_lookup(
        rows.drop("embedding"), materialize(linked, "linked"), "digest", "left"
    )
    return joined.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark sorts NaN above infinity.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (max_abs > 0) & (max_abs < math.inf) & ~F.exists(vector, F.isnull)


def _compute_principal_axes(nodes: DataFrame) -> np.ndarray:
    """Run PCA on unit vectors of the most common length; return axes as columns, highest variance first."""
    most_common = (
        nodes.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    )
    if most_common is None:
        return np.eye(0)

    def sum_moments(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = _normalize_vectors(as_matrix(batch["embedding"]))
        return np.vstack([unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)])

    width, count = most_common
    embeddings = nodes.filter(F.col("width") == width).select("embedding")
    moments = sum_matrices(embeddings, sum_moments, (width + 1, width)) / count
    return np.linalg.eigh(moments[:-1] - np.outer(moments[-1], moments[-1]))[1][
        :, ::-1
    ].copy()


def _assign_tiles(
    nodes: DataFrame, axes: Broadcast, threshold: float, block_values: int
) -> DataFrame:
    """Assign each node a `block` and replicate it to each tile (`width`, `low`, `high`) it is in."""
    payload = nodes.select("node", "copies", "width", "embedding")
    schema = payload.withColumn("lead", F.lit(None).cast("double")).schema
    projected = payload.mapInArrow(partial(_with_leading_coordinate, axes), schema)
    ranked = prefix_sums(projected, ["width"], ["lead", "node"], n_before="width")
    block = F.expr(f"n_before div {block_values}")
    blocked = materialize(ranked.withColumn("block", block), "blocks")

    # Linked unit vectors are at most this many grid steps apart, on any axis.
    radius = math.ceil(
        (math.sqrt(2 - 2 * threshold) + _ROUNDING_TOLERANCE**0.5) * _STEPS_PER_UNIT
    )
    cells = blocked.select(
        "width", "block", F.floor(F.col("lead") * _STEPS_PER_UNIT).alias("step")
    )
    cell_blocks = cells.groupBy("width", "step").agg(
        F.min("block").alias("a"), F.max("block").alias("b")
    )
    window = Window.partitionBy("width").orderBy("step").rangeBetween(-radius, radius)
    neighbor_ranges = cell_blocks.withColumns(
        {"first": F.min("a").over(window), "last": F.max("b").over(window)}
    )
    block_ranges = (
        neighbor_ranges.withColumn("block", F.explode(F.sequence("a", "b")))
        .groupBy("width", "block")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    joined = blocked.join(
        broadcast_if_small(materialize(block_ranges, "partners")), ["width", "block"]
    )
    return joined.withColumn("partner", F.explode(F.sequence("first", "last"))).select(
        *payload.columns,
        "block",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    )


def _with_leading_coordinate(
    axes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = batch["width"].to_numpy()
        leading_coords = np.zeros(batch.num_rows)
        for width in np.unique(widths):
            vectors = as_matrix(batch["embedding"].filter(widths == width))
            leading_coords[widths == width] = _project_onto_axes(vectors, axes.value)[
                :, 0
            ]
        yield batch.append_column("lead", pa.array(leading_coords))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector losslessly by a power of two, so that squares don't overflow or underflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _project_onto_axes(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalize the vectors and, if their dimension matches, project them onto the principal axes."""
    unit_vectors = _normalize_vectors(vectors)
    return unit_vectors @ axes if unit_vectors.shape[1] == len(axes) else unit_vectors


@dataclass(frozen=True)
class _Stages:
    """A tile's vectors, split into a quarter, a quarter and a half of the principal dimensions.

    Each part has an extra last column with the norm of all later dimensions. The dot product of two
    parts is then their contribution to the cosine plus an upper bound on the remaining contribution.
    """

    vectors: np.ndarray
    parts: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray, axes: np.ndarray) -> "_Stages":
        rotated = _project_onto_axes(vectors, axes)
        width = vectors.shape[1]
        parts = [
            np.column_stack(
                [rotated[:, start:end], np.linalg.norm(rotated[:, end:], axis=1)]
            )
            for start, end in pairwise(sorted({0, width // 4, width // 2, width}))
        ]
        return cls(_rescale_vectors(vectors), parts)

    def links(
        self, a: np.ndarray, b: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the pairs of row indices from `a` and `b` whose cosine is at least `threshold`."""
        partial_cosine = None
        for part in self.parts:
            upper_bound = part[a] @ part[b].T
            if partial_cosine is not None:
                upper_bound += partial_cosine
            is_candidate = upper_bound >= threshold - _ROUNDING_TOLERANCE
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            a, b = a[rows], b[columns]
            if not len(a):
                return a, b
            partial_cosine = upper_bound[rows][:, columns] - np.outer(
                part[a, -1], part[b, -1]
            )
        is_linked = partial_cosine >= threshold
        for row, column in np.argwhere(
            np.abs(partial_cosine - threshold) <= _ROUNDING_TOLERANCE
        ):
            x = self.vectors[a[row]]
            y = self.vectors[b[column]]
            is_linked[row, column] = x @ y / math.sqrt((x @ x) * (y @ y)) >= threshold
        rows, columns = np.nonzero(is_linked)
        return a[rows], b[columns]


def _compare_tile(tile: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Return each linked node `b` in a tile, its link count `n` and its union-find root `a`."""
    stages = _Stages.of(as_matrix(tile["embedding"].combine_chunks()), axes)
    nodes, copies, block = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for i in range(0, len(left), _SUBTILE_SIZE):
        for j in range(i if low == high else 0, len(right), _SUBTILE_SIZE):
            a, b = stages.links(
                left[i : i + _SUBTILE_SIZE], right[j : j + _SUBTILE_SIZE], threshold
            )
            if low == high:
                a, b = a[a < b], b[a < b]
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
            union_edges(roots, a, b)
    has_links = n_links > 0
    return pa.table(
        {"a": nodes[roots[has_links]], "b": nodes[has_links], "n": n_links[has_links]}
    )
