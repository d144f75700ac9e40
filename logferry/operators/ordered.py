"""Skew-resistant window functions that stay parallel when one group holds much of the table.

A plain window sorts each group in one task. `OrderedGroups` samples the input first. If no group
is large, it uses plain windows. Otherwise it takes cut points from the sample and range-partitions
the large groups into slices of consecutive rows. Each slice is its own window partition, and one
summary row per slice carries counts and neighbouring values across slice boundaries. The sample
only affects partitioning; results are exact and the same either way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logferry.frames import (
    estimate_source_rows,
    repartition_if_small,
    with_column_no_pushdown,
)
from logferry.sources.scratch import checkpoint

SLICE_ROWS_SETTING = "spark.logferry.sliceRows"
DEFAULT_SLICE_ROWS = 65_536
SAMPLES_PER_SLICE = 16
# Caps the broadcast size of cut points and summary rows. Beyond this limit, slices grow instead.
MAX_CUTS = 2**18
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

SLICE_COLUMN = (
    "_slice"  # Index of the slice within a large group; null if the group isn't split.
)
# Composite key of a slice. The hash comes first because Spark sorts numbers fastest. `_group` holds
# the keys as one struct, so that Spark shuffles by slice even if the rows are partitioned by key.
_SLICE_ID_COLUMNS = ("_hash", SLICE_COLUMN, "_group")


@dataclass(frozen=True)
class ScanSpec:
    """A window computation that `OrderedGroups.scan` evaluates for each row over its group.

    Attributes:
        value: The input expression, evaluated per row.
        over: Builds the window function from a column name and a window. It is applied to the rows
            of a slice, and again to the summaries of a group's slices.
        summarize: Aggregates a slice into a summary, given the value and the rows' sort key.
        merge: Combines the result within the slice with the carry from other slices, if any.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _add_carry(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))


def sum_before(value: Column) -> ScanSpec:
    """Return a scan for the sum over all preceding rows, or 0 if there are none."""
    return ScanSpec(
        value.cast("bigint"),
        lambda name, window: F.coalesce(
            F.sum(name).over(_preceding_frame(window)), F.lit(0)
        ),
        lambda column, _: F.sum(column),
        _add_carry,
    )


def position() -> ScanSpec:
    """Return a scan for the zero-based row number within the group."""
    return sum_before(F.lit(1))


def group_size() -> ScanSpec:
    """Return a scan for the number of rows in the group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return ScanSpec(
        F.lit(1),
        lambda name, window: F.sum(name).over(window.rowsBetween(*unbounded_frame)),
        lambda column, _: F.sum(column),
        lambda own, carried: F.coalesce(carried, own),
    )


def max_before(value: Column) -> ScanSpec:
    """Return a scan for the maximum over all preceding rows."""
    return ScanSpec(
        value,
        lambda name, window: F.max(name).over(_preceding_frame(window)),
        lambda column, _: F.max(column),
        F.greatest,
    )


def last_before(value: Column) -> ScanSpec:
    """Return a scan for the previous non-null value. For a struct, this acts like `lag`."""
    return ScanSpec(
        value,
        lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda column, key: F.max_by(column, F.when(column.isNotNull(), key)),
        F.coalesce,
    )


def first_after(value: Column) -> ScanSpec:
    """Return a scan for the next non-null value. For a struct, this acts like `lead`."""
    return ScanSpec(
        value,
        lambda name, window: F.expr(f"lead({name}) IGNORE NULLS").over(window),
        lambda column, key: F.min_by(column, F.when(column.isNotNull(), key)),
        F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, ascending with nulls first."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_split: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Group the rows and split large groups into slices.

        Unless the input is small, this runs a sampling job over its sort columns. `rows` is then
        evaluated more than once, so materialize it first if it is expensive to compute.
        """
        keyed = rows.withColumns({"_hash": F.xxhash64(*keys), "_key": F.struct(*order)})
        cuts, max_group_cuts = _compute_slice_boundaries(keyed.select("_hash", "_key"))
        if max_group_cuts:
            sliced = _assign_slices(
                keyed.join(F.broadcast(cuts), "_hash", "left"), max_group_cuts
            )
            rows = sliced.withColumn("_group", F.struct(*keys)).select(
                *rows.columns, *_SLICE_ID_COLUMNS
            )
        return cls(rows, tuple(keys), tuple(order), is_split=max_group_cuts > 0)

    def scan(self, **specs: ScanSpec) -> DataFrame:
        """Return the rows with one column added per scan spec. Values should be narrow."""
        return self.with_scanned(**specs).rows.drop(*_SLICE_ID_COLUMNS)

    def with_scanned(self, **specs: ScanSpec) -> OrderedGroups:
        """Like `scan`, but return `OrderedGroups` so that scans can be chained."""
        values = self.rows.withColumns(
            {name: spec.value for name, spec in specs.items()}
        )
        window = Window.partitionBy(*self._partition).orderBy(*self.order)
        rows = values.withColumns(
            {name: spec.over(name, window) for name, spec in specs.items()}
        )
        if self.is_split:
            merged = {
                name: spec.merge(F.col(name), F.col("_carried")[name])
                for name, spec in specs.items()
            }
            carried = F.broadcast(self._carried(values, specs))
            rows = (
                rows.join(carried, list(_SLICE_ID_COLUMNS), "left")
                .withColumns(merged)
                .drop("_carried")
            )
        return replace(self, rows=rows)

    def head(self, n: int, name: str) -> DataFrame:
        """Return the first `n` rows of each group, with a zero-based row number in column `name`."""
        rows = self.rows
        if self.is_split:
            # Every slice but the last holds at least the sampled rows that defined it.
            max_slices = math.ceil(n / _get_samples_per_slice(rows))
            rows = rows.filter(F.coalesce(F.col(SLICE_COLUMN), F.lit(0)) < max_slices)
            if n > int(rows.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
                # Spark won't apply a limit this large before the shuffle, so prune by slice offset.
                offsets = self._carried(
                    rows.withColumn(name, F.lit(1)), {name: position()}
                )
                with_offsets = rows.join(
                    F.broadcast(offsets), list(_SLICE_ID_COLUMNS), "left"
                )
                rows = with_offsets.filter(F.zeroifnull(F.col("_carried")[name]) < n)
            rows = rows.drop("_carried", *_SLICE_ID_COLUMNS)
        rank = F.row_number().over(Window.partitionBy(*self.keys).orderBy(*self.order))
        ranked = rows.withColumn(name, rank).filter(F.col(name) <= n)
        return ranked.withColumn(name, (F.col(name) - 1).cast("bigint"))

    def rolling(
        self, lookback: int, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> DataFrame:
        """Add window columns that read at most `lookback` preceding rows and no following rows."""
        if not self.is_split:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return repartition_if_small(self.rows, *self.keys).withColumns(
                build_columns(window)
            )
        # Split into equal blocks and copy each block's last rows into the next as lookback overlap.
        block_size = max(lookback, get_slice_rows(self.rows))
        own_block = F.expr(f"_place div {block_size}")
        overlap_block = F.expr(f"(_place + {lookback}) div {block_size}")
        window = Window.partitionBy(*self.keys, "_block").orderBy("_place")
        return (
            self.scan(_place=position())
            .withColumn("_block", F.explode(F.sequence(own_block, overlap_block)))
            .withColumns(build_columns(window))
            .filter(F.col("_block") == own_block)
            .drop("_place", "_block")
        )

    def per_slice(self, *aggregates: Column) -> DataFrame:
        """Aggregate each slice or unsplit group. Return keys, `SLICE_COLUMN` and the aggregates."""
        result = self.rows.groupBy(*self._partition).agg(*aggregates)
        if self.is_split:
            return result.select("_group.*", *result.drop("_hash", "_group").columns)
        return result.withColumn(SLICE_COLUMN, F.lit(None).cast("int"))

    @property
    def _partition(self) -> tuple[str, ...]:
        return _SLICE_ID_COLUMNS if self.is_split else self.keys

    def _carried(self, values: DataFrame, specs: dict[str, ScanSpec]) -> DataFrame:
        """Compute each slice's carry from the rest of its group. Yields at most two rows per cut."""
        sort_key = F.struct(*self.order)
        summaries = (
            values.filter(F.col(SLICE_COLUMN).isNotNull())
            .groupBy(*_SLICE_ID_COLUMNS)
            .agg(
                *(
                    spec.summarize(F.col(name), sort_key).alias(name)
                    for name, spec in specs.items()
                )
            )
        )
        window = Window.partitionBy("_group").orderBy(SLICE_COLUMN)
        carried = (spec.over(name, window).alias(name) for name, spec in specs.items())
        return summaries.select(
            *_SLICE_ID_COLUMNS, F.struct(*carried).alias("_carried")
        )


def get_slice_rows(rows: DataFrame) -> int:
    """Return the target number of rows per slice from the DataFrame's session config."""
    return int(rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def _get_samples_per_slice(rows: DataFrame) -> int:
    return min(SAMPLES_PER_SLICE, get_slice_rows(rows))


def _compute_slice_boundaries(keyed: DataFrame) -> tuple[DataFrame | None, int]:
    """Return the sorted `_cuts` per large group's `_hash`, and an upper bound on cuts per group."""
    if estimate_source_rows(keyed) <= 2 * get_slice_rows(keyed):
        return None, 0  # The input is too small to justify a sampling job.
    samples_per_slice = _get_samples_per_slice(keyed)
    stride = get_slice_rows(keyed) // samples_per_slice
    sample_hash = F.xxhash64("_hash", "_key")
    sample = checkpoint(keyed.filter(sample_hash % stride == 0).distinct())
    counts = sample.groupBy("_hash").agg(
        F.expr(f"count(*) div {samples_per_slice}").alias("n")
    )
    total_cuts, max_group_cuts = counts.agg(F.sum("n"), F.max("n")).first()
    if not total_cuts:
        return None, 0

    downsample_factor = math.ceil(2 * total_cuts / MAX_CUTS)
    rank = F.row_number().over(Window.partitionBy("_hash").orderBy("_key"))
    cuts = (
        sample.filter(sample_hash % (stride * downsample_factor) == 0)
        .withColumn("rank", rank)
        .filter(F.col("rank") % samples_per_slice == 0)
        .limit(MAX_CUTS)
        .groupBy("_hash")
        .agg(F.sort_array(F.collect_list("_key")).alias("_cuts"))
    )
    return checkpoint(cuts), min(max_group_cuts, MAX_CUTS)


def _assign_slices(rows: DataFrame, max_group_cuts: int) -> DataFrame:
    """Set `SLICE_COLUMN` to the number of `_cuts` below the row's `_key`, using binary search.

    The search is unrolled because generated code reads the broadcast array in place, whereas a
    lambda would copy it for every row.
    """
    cuts_below = F.col("_below")
    rows = rows.withColumn("_below", F.when(F.col("_cuts").isNotNull(), 0))
    for bit in reversed(range(max_group_cuts.bit_length())):
        candidate = cuts_below + 2**bit
        is_above_cut = F.get("_cuts", candidate - 1) < F.col("_key")
        rows = rows.withColumn(
            "_below", F.when(is_above_cut, candidate).otherwise(cuts_below)
        )
    return with_column_no_pushdown(rows, SLICE_COLUMN, cuts_below)
