"""Replay stored tables through a streaming query, to backfill its state or to test it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logferry.sources.store import Store
from logferry.sources.tables import Tables
from logferry.streaming.runner import read_file_stream

N_ARRIVALS = 2


def split_unordered(column: str, n_batches: int = N_ARRIVALS) -> list[Column]:
    """Return filters that hash-partition all rows into micro-batches, ignoring order."""
    return [F.pmod(F.xxhash64(column), F.lit(n_batches)) == n for n in range(n_batches)]


def split_by_range(
    df: DataFrame, column: str, n_batches: int = N_ARRIVALS
) -> list[Column]:
    """Return filters that split all rows into micro-batches by ascending ranges of a non-null column."""
    quantiles = [n / n_batches for n in range(1, n_batches)]
    boundaries = df.agg(F.percentile_approx(column, quantiles)).first()[0] or []
    batch_index = sum(
        ((F.col(column) > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    return [batch_index == n for n in range(n_batches)]


def run_backfill(
    tables: Tables,
    table_names: list[str],
    batch_filters: list[Column],
    start_query: Callable[..., StreamingQuery],
    output_path: str | None = None,
) -> Store:
    """Replay the named tables one micro-batch at a time, and return the query's output store.

    `start_query` is called with one stream per table and the store, which is at `output_path` if
    given. The query stops after each micro-batch and resumes from its checkpoint for the next.
    """
    spark = tables.spark
    store = Store(spark, output_path) if output_path else Store.scratch(spark, "stream")
    landing_store = Store(spark, f"{store.root}/landing")
    for batch_index, batch_filter in enumerate(batch_filters):
        landing_store.step(batch_index).write_all(
            {name: tables.read(name).filter(batch_filter) for name in table_names}
        )
        resume_backfill(store, table_names, start_query)
    return store


def resume_backfill(
    store: Store, table_names: list[str], start_query: Callable[..., StreamingQuery]
) -> None:
    """Resume a backfill query from its checkpoint and process all available input."""
    streams = (
        read_file_stream(store.spark, name, f"{store.root}/landing/{name}")
        for name in table_names
    )
    start_query(*streams, store).awaitTermination()
