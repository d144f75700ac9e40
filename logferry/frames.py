"""DataFrame helpers shared by the operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COMPRESSION_RATIO = 4  # Typical ratio of in-memory row size to Parquet row size.
_MIN_TASK_BYTES = (
    128 * 2**10
)  # Minimum on-disk input per task, regardless of per-row cost.
_SPLIT_BYTES = (
    4 * 2**20
)  # With this much per core, Spark's own file splits keep all cores busy.


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Predicate pushdown inlines an ordinary column's expression into every pushed filter. Spark
    doesn't push filters through `explode`, so it acts as a barrier.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's input size without running a job; very large if it is unknown."""
    return sum(n_bytes for n_bytes, _ in _get_source_stats(df))


def estimate_source_rows(df: DataFrame) -> int:
    """Estimate a DataFrame's input row count from the size and row width of its sources."""
    return sum(
        n_bytes * _COMPRESSION_RATIO // max(width, 1)
        for n_bytes, width in _get_source_stats(df)
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input so that expensive work isn't limited to one or two tasks.

    Spark sizes tasks by bytes, not by compute cost. Large inputs are returned without a shuffle.
    """
    n_bytes = estimate_source_bytes(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * _MIN_TASK_BYTES <= n_bytes < n_cores * _SPLIT_BYTES:
        return df.repartition(min(n_cores, n_bytes // _MIN_TASK_BYTES), *keys)
    return df


def _get_source_stats(df: DataFrame) -> list[tuple[int, int]]:
    """Return the stored size and default row width, in bytes, of each leaf relation in the plan."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = (leaves.apply(i) for i in range(leaves.size()))
    return [
        (int(str(rel.stats().sizeInBytes())), rel.schema().defaultSize())
        for rel in relations
    ]
