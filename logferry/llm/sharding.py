"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Linked nodes start evenly distributed. In each round, a node proposes a move to a shard that holds
more of its neighbours than its current one. If two neighbours both propose a move, only the one
with the higher gain proceeds, so every move reduces the edge cut. Moves are then accepted, best
first, up to each shard's quota. Isolated nodes are assigned last to even out the shard sizes.

Based on Ugander and Backstrom, WSDM 2013. Uses only DataFrame operations.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logferry.frames import total
from logferry.llm.corpus import doc_id, text
from logferry.llm.prefix_sums import prefix_sums
from logferry.operators.joins import broadcast_if_small, join_lookup
from logferry.sources.scratch import materialize

_RECORD_OVERHEAD = 16  # Bytes per document in addition to its text.
_SLOTS_PER_RUN = 1024  # A shard's rows are returned in sorted runs of this many slots.
_ROWS_PER_NODE = (
    4  # Covers the epochs of a mix, so its texts need not be materialized again.
)


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes."""
    return F.zeroifnull(F.octet_length(text())).cast("bigint") + _RECORD_OVERHEAD


def shard_documents(
    docs: DataFrame, n_shards: int, links: DataFrame | None = None, max_rounds: int = 10
) -> DataFrame:
    """Add `shard` and `slot` columns, with slots numbered consecutively from 0 in each shard.

    Shards are balanced by `stored_size`. Identical texts are linked, as are the ids `a` and `b` in
    each row of `links`. Slots are ordered by hash, so a shard is read in shuffled order.

    Null and empty texts count only the record overhead, and null texts are not linked. Rows with a
    null id are assigned normally. Up to four duplicate rows are assigned together and get adjacent
    slots; larger groups are assigned row by row, like other identical texts. Existing `shard` and
    `slot` columns are replaced, all other columns are kept, and empty input returns no rows.
    """
    # A hash collision is harmless: the two documents would just be assigned together.
    node = F.xxhash64(doc_id(), text()).alias("node")
    keyed_docs = docs.drop("shard", "slot").select(node, F.struct("*").alias("doc"))
    rows, nodes = _compute_node_weights(keyed_docs)
    oversized_nodes = nodes.filter(F.col("copies") > _ROWS_PER_NODE).select("node")
    if not oversized_nodes.isEmpty():
        keyed_docs = _split_duplicate_nodes(
            keyed_docs, materialize(oversized_nodes, "crowded")
        )
        rows, nodes = _compute_node_weights(keyed_docs)

    edges = _build_duplicate_text_edges(rows)
    if links is not None:
        edges = edges.unionByName(_links_to_node_edges(links, rows))
    assignments = balanced_shards(nodes, edges, n_shards, max_rounds)
    with_offsets = prefix_sums(assignments, ["shard"], ["node"], first_slot="copies")
    node_slots = materialize(
        with_offsets.select("node", "shard", "first_slot"), "places"
    )

    run_id = F.expr(f"first_slot div {_SLOTS_PER_RUN}")
    run_window = Window.partitionBy("shard", run_id).orderBy("first_slot")
    slot = (
        F.col("first_slot")
        + F.row_number().over(run_window)
        - F.rank().over(run_window)
    )
    return join_lookup(keyed_docs, node_slots, "node").select(
        "doc.*", "shard", slot.alias("slot")
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of `shard_documents` to a new directory as Parquet, and read it back.

    Each shard is a `shard=N` partition that can be read independently. A large shard is written by
    many tasks, and each file is sorted by slot.
    """
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)
    stored = sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        output_dir
    )
    return stored.select(
        [f"`{name.replace('`', '``')}`" for name in sharded_docs.columns]
    )


def balanced_shards(
    nodes: DataFrame,
    edges: DataFrame,
    n_shards: int,
    max_rounds: int = 10,
    slack: float = 0.02,
) -> DataFrame:
    """Assign a `shard` to nodes with a unique `node` and a positive `weight`, given edges `a`-`b`.

    Every shard ends up within about one node of the mean weight, provided the isolated nodes weigh
    at least `slack` times the linked ones. Otherwise a shard may also deviate by that fraction.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    both_directions = F.expr(
        "array(struct(a AS node, b AS other), struct(b AS node, a AS other))"
    )
    directed_edges = materialize(
        edges.filter("a != b").select(F.inline(both_directions)).distinct(), "arcs"
    )
    anchors = directed_edges.groupBy("node").agg(
        F.least("node", F.min("other")).alias("anchor")
    )
    with_anchors = materialize(
        nodes.join(broadcast_if_small(anchors), "node", "left"), "anchored"
    )
    is_linked = F.isnotnull("anchor")
    linked_weight, isolated_weight = with_anchors.agg(
        total(F.when(is_linked, F.col("weight"))),
        total(F.when(~is_linked, F.col("weight"))),
    ).first()

    mean_linked_load = linked_weight / n_shards
    mean_load = (linked_weight + isolated_weight) / n_shards
    max_load = max(mean_load, mean_linked_load * (1 + slack))
    min_load = 0 if max_load == mean_load else mean_linked_load * (1 - slack)

    # Start nodes with the same smallest neighbour next to each other, which saves many rounds.
    initial = _assign_by_cumulative_weight(
        with_anchors.filter(is_linked),
        [F.xxhash64("anchor"), "node"],
        [mean_linked_load] * n_shards,
    )
    assignments = materialize(initial, "placed")
    loads = _compute_shard_loads(assignments, n_shards)
    for round_number in range(max_rounds):
        inflow_quotas = [max_load - load for load in loads]
        outflow_quotas = [load - min_load for load in loads]
        proposals = materialize(
            _propose_moves(
                assignments, directed_edges, inflow_quotas, outflow_quotas, round_number
            ),
            "wishes",
        )
        if proposals.isEmpty():
            break
        moves = _limit_moves_to_quotas(
            _drop_conflicting_moves(proposals, directed_edges), "wanted", inflow_quotas
        )
        if min_load:
            moves = _limit_moves_to_quotas(moves, "shard", outflow_quotas)
        with_moves = assignments.join(
            broadcast_if_small(moves.select("node", "wanted")), "node", "left"
        )
        shard = F.coalesce("wanted", "shard")
        assignments = materialize(
            with_moves.withColumn("shard", shard).drop("wanted"), "placed"
        )
        loads = _compute_shard_loads(assignments, n_shards)

    isolated_assignments = _assign_by_cumulative_weight(
        with_anchors.filter(~is_linked),
        ["node"],
        _compute_fill_amounts(loads, isolated_weight),
    )
    return materialize(
        assignments.unionByName(isolated_assignments).drop("anchor"), "shards"
    )


def _compute_node_weights(keyed_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-row `node`, `doc_id`, `text_hash` and `size`, and per-node `weight` and `copies`."""
    text_hash = F.when(text().isNotNull(), F.xxhash64(text())).alias("text_hash")
    texts = keyed_docs.select("node", "doc.doc_id", "doc.text")
    sizes = texts.select("node", doc_id(), text_hash, stored_size().alias("size"))
    rows = materialize(sizes, "sizes")
    nodes = rows.groupBy("node").agg(
        F.sum("size").alias("weight"), F.count("*").alias("copies")
    )
    return rows, materialize(nodes, "nodes")


def _split_duplicate_nodes(
    keyed_docs: DataFrame, oversized_nodes: DataFrame
) -> DataFrame:
    """Give each row of the oversized nodes its own `node` id.

    The rows are indistinguishable, so they are materialized with a surrogate id. The new node ids
    derive from the row number within each node, so they do not depend on the input partitioning.
    """
    duplicates = join_lookup(keyed_docs, oversized_nodes, "node", "left_semi")
    with_row_ids = materialize(
        duplicates.withColumn("place", F.monotonically_increasing_id()), "repeated"
    )
    numbered = prefix_sums(with_row_ids, ["node"], ["place"], copy=F.lit(1))
    rekeyed = numbered.select(F.xxhash64("node", "copy").alias("node"), "doc")
    return join_lookup(keyed_docs, oversized_nodes, "node", "left_anti").unionByName(
        rekeyed
    )


def _build_duplicate_text_edges(rows: DataFrame) -> DataFrame:
    """Link each group of identical texts as a star graph, to avoid generating all pairs."""
    groups = rows.groupBy("text_hash").agg(
        F.min("node").alias("a"), F.max("node").alias("last")
    )
    hubs = materialize(groups.filter("a != last").drop("last"), "hubs")
    return join_lookup(rows, hubs, "text_hash", salt_by="node").selectExpr(
        "a", "node AS b"
    )


def _links_to_node_edges(links: DataFrame, rows: DataFrame) -> DataFrame:
    """Map links between ids to edges between nodes. An id with several texts uses its smallest node."""
    nodes = rows.groupBy("doc_id").agg(F.min("node").alias("node"))
    edges = links.select(F.col("a").cast("bigint"), F.col("b").cast("bigint"))
    for endpoint in ("a", "b"):
        joined = join_lookup(
            edges, nodes.withColumnRenamed("doc_id", endpoint), endpoint
        )
        edges = joined.drop(endpoint).withColumnRenamed("node", endpoint)
    return edges


def _lookup_by_shard(values: Sequence[float], shard: Column | str) -> Column:
    return F.get(F.lit([float(value) for value in values]), shard)


def _compute_shard_loads(assignments: DataFrame, n_shards: int) -> list[int]:
    loads = dict(assignments.groupBy("shard").agg(F.sum("weight")).collect())
    return [loads.get(shard, 0) for shard in range(n_shards)]


def _compute_fill_amounts(loads: Sequence[int], extra_weight: int) -> list[float]:
    """Distribute `extra_weight` so that the least loaded shards reach the same load (water-filling)."""
    target_load = min(
        (cumulative_load + extra_weight) / n
        for n, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    return [max(target_load - load, 0) for load in loads]


def _assign_by_cumulative_weight(
    nodes: DataFrame,
    order_cols: Sequence[Column | str],
    target_weights: Sequence[float],
) -> DataFrame:
    """Split the sorted nodes into shards of the target weights, by each node's cumulative midpoint."""
    upper_bounds = list(accumulate(target_weights[:-1])) + [float("inf")]
    midpoint = F.col("ahead") + F.col("weight") / 2
    assignments = prefix_sums(nodes, [], order_cols, ahead="weight").withColumn(
        "shard", F.lit(0)
    )
    for bit in reversed(range(len(target_weights).bit_length())):
        candidate_shard = F.col("shard") + 2**bit
        is_past_bound = _lookup_by_shard(upper_bounds, candidate_shard - 1) <= midpoint
        shard = F.when(is_past_bound, candidate_shard).otherwise(F.col("shard"))
        assignments = assignments.withColumn("shard", shard)
    return assignments.drop("ahead")


def _propose_moves(
    assignments: DataFrame,
    directed_edges: DataFrame,
    inflow_quotas: Sequence[float],
    outflow_quotas: Sequence[float],
    seed: int,
) -> DataFrame:
    """Return the target shard (`wanted`) and `gain` of each node's best improving move within quota."""
    neighbours = assignments.select(
        F.col("node").alias("other"), F.col("shard").alias("wanted")
    )
    neighbour_counts = (
        join_lookup(directed_edges, neighbours, "other", salt_by="node")
        .groupBy("node", "wanted")
        .count()
    )
    fits_quota = F.col("weight") <= F.least(
        _lookup_by_shard(inflow_quotas, "wanted"),
        _lookup_by_shard(outflow_quotas, "shard"),
    )
    tiebreaker = F.xxhash64(F.lit(seed), "node", "wanted").alias("lot")
    candidates = neighbour_counts.join(broadcast_if_small(assignments), "node").groupBy(
        "node", "shard", "weight"
    )
    best_moves = candidates.agg(
        F.max(F.when(fits_quota, F.struct("count", tiebreaker, "wanted"))).alias(
            "best"
        ),
        total(F.when(F.col("wanted") == F.col("shard"), F.col("count"))).alias(
            "at_home"
        ),
    )
    gain = (F.col("best.count") - F.col("at_home")).alias("gain")
    return best_moves.select(
        "node", "shard", "weight", "best.wanted", "best.lot", gain
    ).filter("gain > 0")


def _drop_conflicting_moves(
    proposals: DataFrame, directed_edges: DataFrame
) -> DataFrame:
    """Drop a node's proposed move if any of its neighbours has a higher-priority one."""
    priority = F.struct("gain", "lot", "node")
    node_priorities = proposals.select("node", priority.alias("mine"))
    neighbour_priorities = proposals.select(
        F.col("node").alias("other"), priority.alias("theirs")
    )
    conflicts = join_lookup(
        join_lookup(directed_edges, node_priorities, "node"),
        neighbour_priorities,
        "other",
    )
    rejected_nodes = (
        conflicts.filter(F.col("theirs") > F.col("mine")).select("node").distinct()
    )
    return materialize(
        proposals.join(broadcast_if_small(rejected_nodes), "node", "left_anti"), "moves"
    )


def _limit_moves_to_quotas(
    moves: DataFrame, shard_col: str, quotas: Sequence[float]
) -> DataFrame:
    """Keep each shard's moves in descending order of gain per weight, up to its quota."""
    priority_order = [(F.col("gain") / F.col("weight")).desc(), "node"]
    ranked = prefix_sums(moves, [shard_col], priority_order, ahead="weight")
    return ranked.filter(
        F.col("ahead") + F.col("weight") <= _lookup_by_shard(quotas, shard_col)
    ).drop("ahead")
