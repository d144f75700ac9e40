"""Near-duplicate document detection using bottom-k MinHash sketches with exact verification.

1. Collapse identical shingle sets into one node.
2. Build an inverted index from sketch values to nodes. Similar nodes share many values, so each
   node is indexed under only its rarest ones, which keeps boilerplate out of most posting lists.
3. Choose a pivot for each posting list; the lists that share a pivot form its *neighbourhood*.
   Compare every member with the pivot, which resolves duplicate groups of any size in linear work.
4. In neighbourhoods that still span several components, prune members whose exact overlap with
   other components is too small, and compare the rest in tiles of bounded size.

Posting lists are never truncated and candidate pairs are never materialized. `sketches.link_tile`
does the comparison: overlap, then the estimate from the union's sketch, then exact Jaccard.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.frames import first_per_key, total
from logferry.llm.clusters import label_components, with_component_ids
from logferry.llm.corpus import (
    KEY_SCHEMA,
    doc_key,
    join_decisions,
    select_keyed_texts,
    deduplicate_by_group,
    text,
)
from logferry.llm.sketches import (
    SimilarityConfig,
    link_tile,
    shingle_texts,
    sketch_texts,
)
from logferry.operators.joins import broadcast_if_small, join_lookup
from logferry.operators.ordered import get_slice_rows
from logferry.sources.scratch import materialize

_SLICES_PER_BLOCK = 4  # Block capacity, in slices of shingles. A tile pairs two blocks.
_MEMBER_OVERHEAD = (
    256  # Fixed weight added to each shingle count, to bound the members per block.
)
_SMALL_BLOCKS_PER_BLOCK = 16
_LONG_LIST_THRESHOLD = 16


def near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Link documents with similar word shingle sets and label the connected components.

    Words are split on ASCII whitespace, with A to Z lowercased. Returns each row's `doc_id`,
    `n_shingles`, `component_id` (the smallest id in its component) and `kept` (it has that id).

    A text shorter than the shingle size forms a single shingle. Null and blank texts have no
    shingles and match nothing. Duplicate rows get identical results, and different texts with the
    same id are evaluated separately. A row with a null id is kept only if all ids in its component
    are null. Other columns are ignored, and empty input returns no rows.
    """
    rows, duplicate_nodes = _group_near_duplicates(docs, rule)
    component_ids = materialize(
        duplicate_nodes.select("digest", "component_id"), "groups"
    )
    component_id = F.coalesce("component_id", "key.doc_id")
    return join_lookup(rows, component_ids, "digest", "left").select(
        "key.doc_id",
        F.col("n").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` component: the smallest id, with all its columns.

    Ties, such as duplicate rows, are broken by hash. Texts without words are kept once per key.
    """
    rows, duplicate_nodes = _group_near_duplicates(docs, rule)
    groups = duplicate_nodes.select(
        "digest", F.coalesce("component", "node").alias("group")
    )
    rows_with_group = join_lookup(rows, materialize(groups, "groups"), "digest", "left")
    # A text without words is grouped only with rows that have the same key.
    is_blank = F.col("n") == 0
    group = F.struct("group", F.when(is_blank, F.col("key")).alias("blank")).alias(
        "group"
    )
    return deduplicate_by_group(
        docs,
        rows_with_group.filter(F.isnotnull("group") | is_blank).select("key", group),
    )


def _group_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key`, `n` and `digest`, and the duplicated or linked nodes with components."""
    schema = f"{KEY_SCHEMA}, n bigint, digest binary, sketch array<bigint>"
    sketches = select_keyed_texts(docs).mapInArrow(partial(sketch_texts, rule), schema)
    rows = materialize(sketches, "sketches")
    distinct_sets = (
        rows.filter("n > 0")
        .groupBy("digest", "n")
        .agg(
            F.min("key").alias("key"),
            F.min("key.doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
    )
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    members = materialize(
        _build_neighbourhoods(_build_inverted_index(nodes, rule)), "neighbourhoods"
    )
    sets = materialize(_load_shingle_sets(docs, nodes, members, rule), "sets")
    initial_columns = {
        "component": F.col("node"),
        "is_loose": F.col("node") == F.col("pivot"),
    }
    edges = _compare(members.withColumns(initial_columns), sets, rule)
    labels = label_components(edges)

    non_pivots = members.filter("is_central AND node != pivot").select(
        "pivot", "node", "n"
    )
    labelled = non_pivots.join(broadcast_if_small(labels), "node", "left")
    unresolved = _filter_multi_component_members(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    if not unresolved.isEmpty():
        unresolved = _filter_multi_component_members(
            _prune_by_overlap(unresolved, sets, rule)
        )
    if not unresolved.isEmpty():
        labels = label_components(edges.unionByName(_compare(unresolved, sets, rule)))
    labelled_nodes = with_component_ids(nodes.drop("sketch"), labels)
    return rows.drop("sketch"), labelled_nodes.filter(
        F.isnotnull("component") | (F.col("copies") > 1)
    )


def _build_inverted_index(nodes: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return one row per indexed `value` and `node`; `typical` is the node's mean log value frequency.

    If two sketches share m values, the rarest of these is not among the m - 1 most frequent values
    of either. Those need not be indexed, and neither do values that occur in only one sketch.
    """
    sketch_values = nodes.select("node", "n", F.explode("sketch").alias("value"))
    shared_values = materialize(
        sketch_values.groupBy("value").count().filter("count > 1"), "values"
    )
    sketch_size = F.least("n", F.lit(rule.sketch_size))
    ranked = (
        join_lookup(sketch_values, shared_values, "value", salt_by="node")
        .groupBy("node", "n")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "value")))["value"].alias(
                "values"
            ),
            (F.sum(F.log("count")) / sketch_size).cast("float").alias("typical"),
        )
    )
    numerator, denominator = rule.ratio
    min_overlap = F.least(
        F.lit(rule.least_shared), F.ceil(sketch_size * numerator / denominator)
    )
    prefix_length = F.greatest(F.size("values") - min_overlap + 1, F.lit(0)).cast("int")
    prefixes = ranked.withColumn("values", F.slice("values", 1, prefix_length)).filter(
        F.size("values") > 0
    )
    return (
        materialize(prefixes, "lists")
        .withColumn("value", F.explode("values"))
        .drop("values")
    )


def _build_neighbourhoods(inverted_index: DataFrame) -> DataFrame:
    """Return one row per `pivot` and member `node`. Nodes in one posting list share a central pivot.

    The central pivot is the node with the highest `typical` score: the original among edited
    copies. A long list also uses its shortest node as a pivot, because that is the most likely
    match among texts that share boilerplate.
    """
    central = F.max(F.struct("typical", "node"))["node"]
    shortest = F.when(
        F.count("*") > _LONG_LIST_THRESHOLD, F.min(F.struct("n", "node"))["node"]
    )
    pivot_array = F.when(F.count("*") > 1, F.array(central, shortest)).alias("pivots")
    pivots = materialize(
        inverted_index.groupBy("value").agg(pivot_array).dropna(), "pivots"
    )
    joined = join_lookup(inverted_index, pivots, "value", salt_by="node")
    members = joined.select(
        "node", "n", F.posexplode("pivots").alias("role", "pivot")
    ).dropna()
    return members.groupBy("pivot", "node", "n").agg(
        (F.min("role") == 0).alias("is_central")
    )


def _load_shingle_sets(
    docs: DataFrame, nodes: DataFrame, candidates: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Compute the `shingles` of the candidate nodes in a second pass over their texts."""
    keys = nodes.join(broadcast_if_small(candidates.select("node").distinct()), "node")
    keys = materialize(keys.select("key", "node"), "wanted")
    matched_docs = join_decisions(docs.select(doc_key(), text()), keys)
    texts = first_per_key(matched_docs, ["node"], ["key"])
    return texts.mapInArrow(
        partial(shingle_texts, rule), "node bigint, shingles array<bigint>"
    )


def _filter_multi_component_members(members: DataFrame) -> DataFrame:
    """Keep members of neighbourhoods that span several components.

    `is_loose` marks the members outside the component with the most shingles.
    """
    members = members.select("pivot", "node", "n", "component")
    by_component = members.groupBy("pivot", "component")
    component_sizes = by_component.agg(F.sum("n").alias("all"), F.min("n").alias("n"))
    summaries = component_sizes.groupBy("pivot").agg(
        F.max(F.struct("all", "component"))["component"].alias("heaviest"),
        F.min("n").alias("shortest"),
        F.count("*").alias("n_components"),
    )
    unresolved = join_lookup(
        members, summaries.filter("n_components > 1"), "pivot", salt_by="node"
    )
    return materialize(
        unresolved.withColumn("is_loose", F.expr("component != heaviest")), "divided"
    )


def _prune_by_overlap(
    members: DataFrame, sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with other components to reach the threshold.

    This uses an upper bound on Jaccard similarity: the intersection can only contain shingles that
    occur in another component, and no match is shorter than the neighbourhood's shortest member.
    """
    node_components = broadcast_if_small(members.select("node", "component").distinct())
    shingle = F.explode("shingles").alias("shingle")
    node_shingles = sets.join(node_components, "node").select(
        "node", "component", shingle
    )
    spans_components = F.min("component") != F.max("component")
    shingle_flags = node_shingles.groupBy("shingle").agg(
        spans_components.alias("crosses")
    )
    shared_shingles = materialize(
        shingle_flags.filter("crosses").select("shingle"), "crossing"
    )
    overlaps = join_lookup(
        node_shingles, shared_shingles, "shingle", "left_semi", salt_by="node"
    )
    overlap_counts = materialize(overlaps.groupBy("node").count(), "reach")

    numerator, denominator = rule.ratio
    min_union_size = F.col("n") + F.greatest(
        F.col("shortest") - F.col("count"), F.lit(0)
    )
    with_counts = members.join(broadcast_if_small(overlap_counts), "node")
    return with_counts.filter(
        F.col("count") * denominator >= min_union_size * numerator
    )


def _compare(members: DataFrame, sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Compare `is_loose` members with their whole neighbourhood and return matches as edges `a`-`b`."""
    k = rule.sketch_size
    min_overlap = rule.least_shared
    ratio = rule.ratio

    def compare_tile(tile: pa.Table) -> pa.Table:
        return link_tile(tile, k, min_overlap, ratio)

    sets_with_blocks = sets.join(
        broadcast_if_small(materialize(_assign_blocks(members), "blocks")), "node"
    )
    block, partner = F.col("block"), F.col("partner")
    tiles = (
        sets_with_blocks.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1))
        )
        .filter((block != partner) | ~F.col("is_only_loose"))
        .select(
            "pivot",
            F.least(block, partner).alias("low"),
            F.greatest(block, partner).alias("high"),
            (block <= partner).alias("is_left"),
            (block >= partner).alias("is_right"),
            "node",
            "component",
            "shingles",
        )
    )
    edges = tiles.groupBy("pivot", "low", "high").applyInArrow(
        compare_tile, "a bigint, b bigint"
    )
    return materialize(edges, "links")


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into blocks of bounded weight, `is_loose` members first.

    A member is compared with the blocks numbered below `n_partners`: all blocks if it is loose,
    otherwise only the blocks of loose members.
    """
    is_loose = F.col("is_loose")
    weight = F.col("n") + _MEMBER_OVERHEAD
    block_capacity = _SLICES_PER_BLOCK * max(get_slice_rows(members), _MEMBER_OVERHEAD)

    def count_blocks(condition: Column, capacity: int) -> Column:
        return F.ceil(total(F.when(condition, F.least(weight / capacity, F.lit(1.0)))))

    # A single loose member is cheap to replicate, so use small blocks to spread its work more evenly.
    is_only_loose = F.count_if(is_loose) == 1
    n_small_blocks = F.when(
        is_only_loose,
        count_blocks(~is_loose, block_capacity // _SMALL_BLOCKS_PER_BLOCK),
    )
    block_counts = members.groupBy("pivot").agg(
        count_blocks(is_loose, block_capacity).alias("n_loose"),
        n_small_blocks.otherwise(count_blocks(~is_loose, block_capacity)).alias(
            "n_fixed"
        ),
        is_only_loose.alias("is_only_loose"),
    )
    node_hash = F.xxhash64("node")
    n_loose = F.col("n_loose")
    n_fixed = F.col("n_fixed")
    block = F.when(is_loose, F.pmod(node_hash, n_loose)).otherwise(
        n_loose + F.pmod(node_hash, n_fixed)
    )
    return join_lookup(
        members, materialize(block_counts, "counts"), "pivot", salt_by="node"
    ).select(
        "pivot",
        "node",
        "component",
        "is_only_loose",
        block.alias("block"),
        F.when(is_loose, n_loose + n_fixed).otherwise(n_loose).alias("n_partners"),
    )
