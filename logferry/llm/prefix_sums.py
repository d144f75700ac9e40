"""Distributed prefix sums over groups of any size, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logferry.sources.scratch import materialize


def prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    **values: Column | str,
) -> DataFrame:
    """Add one column per keyword argument, summing its value over the group's preceding rows.

    Rows are range-partitioned by the group and order columns, so a large group spans many tasks.
    Each partition computes local sums and adds the group's total from earlier partitions. The
    partitions are materialized because Spark samples the range bounds, which could change if the
    DataFrame were recomputed.

    Null keys form their own group. Rows that tie on `order_cols` are summed in an undefined order.
    """
    repartitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(repartitioned, "ranges").withColumn(
        "_group", F.struct(F.lit(0), *group_cols)
    )

    def with_preceding_frame(window: Window) -> Window:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    offset_window = with_preceding_frame(Window.partitionBy("_group").orderBy("_range"))
    offset_cols = [
        F.sum(F.sum(value)).over(offset_window).alias(name)
        for name, value in values.items()
    ]
    offsets = partitioned.groupBy("_group", "_range").agg(
        F.struct(*offset_cols).alias("_carried"),
        F.count("*").over(offset_window).alias("_n_earlier"),
    )
    # Only a partition's first group can start in an earlier one, so at most one row each is broadcast.
    broadcast_offsets = F.broadcast(offsets.filter(F.col("_n_earlier") > 0))

    local_window = with_preceding_frame(
        Window.partitionBy("_group", "_range").orderBy(*order_cols)
    )
    sum_cols = [
        (
            F.zeroifnull(F.sum(value).over(local_window))
            + F.zeroifnull(f"_carried.{name}")
        ).alias(name)
        for name, value in values.items()
    ]
    return partitioned.join(broadcast_offsets, ["_group", "_range"], "left").select(
        *df.columns, *sum_cols
    )
