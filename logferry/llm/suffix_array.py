"""Distributed suffix array with longest common prefixes (LCPs), for finding repeated substrings.

The input has one row per symbol, with columns `sequence`, `position` and `symbol`. Positions are
globally unique and consecutive within a sequence, with a gap after each sequence. Every sequence
implicitly ends in a unique sentinel symbol, so no repeat crosses a sequence boundary.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logferry.frames import union_all
from logferry.llm.prefix_sums import prefix_sums
from logferry.operators.joins import broadcast_if_small, join_lookup
from logferry.operators.ordered import get_slice_rows
from logferry.sources.scratch import materialize

_SUFFIX_COLUMNS = ("sequence", "position", "symbol", "rank", "depth")
_SCAN_SCHEMA = (
    "sequence bigint, position bigint, rank bigint, lcp bigint, length bigint"
)


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Return each suffix's `rank` in sorted order and its `lcp` with the preceding suffix."""
    suffixes = _rank_by_prefix_doubling(symbols)
    with_lcps = suffixes.join(
        broadcast_if_small(_compute_long_lcps(suffixes)), "position", "left"
    )
    return with_lcps.select(
        "sequence", "position", "rank", F.coalesce("lcp", "depth").alias("lcp")
    )


def find_later_repeats(suffixes: DataFrame) -> DataFrame:
    """Return `sequence`, `position` and `length` of the maximal substrings that also occur earlier.

    Suffixes that start with the same substring form an interval of the array in which every LCP is
    at least the substring's length. A suffix's longest earlier match is therefore with the nearest
    suffix above or below it that has a lower position. Slices of the array are scanned for these
    in parallel. The few suffixes left unresolved are rescanned in progressively wider slices.
    """
    entries = materialize(suffixes, "suffixes")
    n_suffixes = entries.count()
    n_cores = entries.sparkSession.sparkContext.defaultParallelism
    slice_width = min(get_slice_rows(entries), n_suffixes // (4 * n_cores) + 1)
    matches = []
    while True:
        slices = entries.withColumn("slice", F.expr(f"rank div {slice_width}")).groupBy(
            "slice"
        )
        scanned = materialize(
            slices.applyInArrow(_scan_slice, _SCAN_SCHEMA), "intervals"
        )
        matches.append(scanned.filter(F.col("length") > 0))
        if slice_width >= n_suffixes:
            break
        entries = scanned.dropna(subset="lcp")
        slice_width *= max(get_slice_rows(entries) // 64, 16)

    grouped_by_end = union_all(matches).groupBy(
        "sequence", (F.col("position") + F.col("length")).alias("end")
    )
    longest = grouped_by_end.agg(F.min("position").alias("position"))
    start_window = Window.partitionBy("sequence").orderBy("position", F.desc("end"))
    max_previous_end = F.max("end").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    maximal = longest.withColumn("covered", F.zeroifnull(max_previous_end)).filter(
        "end > covered"
    )
    return maximal.select(
        "sequence", "position", F.expr("end - position").alias("length")
    )


def _rank_by_prefix_doubling(symbols: DataFrame) -> DataFrame:
    """Rank the suffixes by their first 1, 2, 4, ... symbols until no ties remain.

    A rank is the number of smaller suffixes, so it is final once it is unique, and sequences
    without ties are excluded from later iterations. `depth` is the prefix length a suffix was known
    to share with its predecessor when their tie was broken. Their LCP is at least that length and
    less than twice it.
    """
    zero = F.lit(0).cast("bigint")
    unranked = symbols.withColumns({"rank": zero, "depth": zero})
    ranked = _break_ties(
        unranked.withColumn("pair", _rank_pair(F.col("symbol"))), depth=0
    )
    ranked = ranked.withColumn("symbol", F.col("rank"))

    sequence_window = Window.partitionBy("sequence")
    finished, depth = [], 1
    while True:
        next_rank = F.lead("rank", depth).over(sequence_window.orderBy("position"))
        # This hash is injective. It prevents equal suffixes from being sorted by position.
        end_symbol = F.when(next_rank.isNull(), F.xxhash64("sequence"))
        pair = _rank_pair(
            F.struct(next_rank.alias("rank"), end_symbol.alias("end_symbol"))
        )
        paired = ranked.select(
            *_SUFFIX_COLUMNS,
            F.when(F.col("is_tied"), pair).alias("pair"),
            F.max("is_tied").over(sequence_window).alias("has_ties"),
        )
        state = materialize(paired, "ranks")
        finished.append(state.filter(~F.col("has_ties")).select(*_SUFFIX_COLUMNS))
        unfinished = state.filter("has_ties")
        if unfinished.isEmpty():
            return materialize(union_all(finished), "ranks")
        ranked = _break_ties(unfinished, depth)
        depth *= 2


def _rank_pair(secondary_key: Column) -> Column:
    return F.struct("rank", secondary_key.alias("following"))


def _break_ties(suffixes: DataFrame, depth: int) -> DataFrame:
    """Re-rank tied suffixes by the secondary key of their `pair`. Only distinct pairs are sorted."""
    pair_counts = suffixes.dropna(subset="pair").groupBy("pair").count()
    cumulative = prefix_sums(
        pair_counts.withColumn("tie", F.col("pair.rank")), ["tie"], ["pair"], n="count"
    )
    rank_offsets = cumulative.select(
        "pair", F.col("n").alias("step"), (F.col("count") > 1).alias("is_tied")
    )
    return join_lookup(
        suffixes, rank_offsets, "pair", "left", salt_by="position"
    ).withColumns(
        {
            "rank": F.col("rank") + F.zeroifnull("step"),
            "depth": F.when(F.col("step") > 0, depth).otherwise(F.col("depth")),
            "is_tied": F.coalesce("is_tied", F.lit(False)),
        }
    )


def _compute_long_lcps(suffixes: DataFrame) -> DataFrame:
    """Compute the exact `lcp` of each `position` whose `depth` gives only a lower bound.

    A chain of suffixes at consecutive positions, whose predecessors are also consecutive, ends at
    the same mismatch. Symbols are therefore compared only for the last suffix of each chain, and
    only beyond its depth.
    """
    predecessors = suffixes.select(
        (F.col("rank") + 1).alias("rank"), F.col("position").alias("other")
    )
    unresolved = suffixes.filter(F.col("depth") > 1).join(predecessors, "rank")
    with_shift = unresolved.withColumn("shift", F.col("other") - F.col("position"))
    row_number = F.row_number().over(
        Window.partitionBy("sequence", "shift").orderBy("position")
    )
    chains = (
        with_shift.withColumn("chain", F.col("position") - row_number)
        .groupBy("sequence", "shift", "chain")
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.max_by("depth", "position").alias("depth"),
        )
    )
    probe_position = F.explode(F.expr("sequence(last + depth, last + 2 * depth - 1)"))
    probes = chains.withColumn("here", probe_position).withColumn(
        "there", F.expr("here + shift")
    )
    for side in ("here", "there"):
        symbol_lookup = suffixes.select(
            F.col("position").alias(side), F.col("symbol").alias(f"symbol_{side}")
        )
        probes = probes.join(symbol_lookup, side, "left")
    is_mismatch = F.coalesce(F.col("symbol_here") != F.col("symbol_there"), F.lit(True))
    first_mismatches = (
        probes.filter(is_mismatch)
        .groupBy("first", "last")
        .agg(F.min("here").alias("end"))
    )
    exploded = first_mismatches.withColumn(
        "position", F.explode(F.sequence("first", "last"))
    )
    return materialize(
        exploded.select("position", F.expr("end - position").alias("lcp")), "prefixes"
    )


def _scan_slice(entries: pa.Table) -> pa.Table:
    """Add each suffix's longest earlier match within a slice, and null `lcp` for resolved suffixes.

    A suffix is unresolved if it has no suffix with a lower position on one side. Only unresolved
    suffixes can be the nearest earlier suffix of an entry outside the slice, and they always
    include the slice's first and last entries.
    """
    entries = entries.sort_by("rank")
    positions = entries["position"].to_numpy()
    lcps = entries["lcp"].to_numpy()
    lcp_above = _lcp_with_earlier_position(positions, lcps)
    lcp_below = _lcp_with_earlier_position(positions[::-1], np.roll(lcps, -1)[::-1])[
        ::-1
    ]

    is_resolved = (lcp_above >= 0) & (lcp_below >= 0)
    unresolved = np.flatnonzero(~is_resolved)
    merged_lcps = np.zeros_like(lcps)
    merged_lcps[unresolved] = np.minimum.reduceat(
        lcps, np.concatenate([[0], unresolved[:-1] + 1])
    )
    return (
        entries.select(["sequence", "position", "rank"])
        .append_column("lcp", pa.array(merged_lcps, mask=is_resolved))
        .append_column("length", pa.array(np.maximum(lcp_above, lcp_below)))
    )


def _lcp_with_earlier_position(positions: np.ndarray, lcps: np.ndarray) -> np.ndarray:
    """Return each entry's LCP with the nearest preceding entry at a lower position, or -1 if none."""
    result, stack = [], []
    for position, lcp in zip(positions.tolist(), lcps.tolist()):
        while stack and stack[-1][0] > position:
            lcp = min(lcp, stack.pop()[1])
        result.append(lcp if stack else -1)
        stack.append((position, lcp))
    return np.array(result, np.int64)
