"""Helpers for running a job on every micro-batch of a stream.

The micro-batch ID is the job's step number, so when Spark replays a micro-batch after a restart,
the job completes its remaining writes without duplicating any. No stream here uses a watermark,
because late changes and late answers must still be replicated. Each stream needs its own store.
"""

import logging
import time
from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logferry.schema import schema_of
from logferry.sources.store import Step, Store

logger = logging.getLogger(__name__)

# Seconds to wait before the first, second and third retry of a failed micro-batch.
RETRY_DELAYS = (60, 120, 300)


def read_file_stream(
    spark: SparkSession, table: str, path: str, **options: str
) -> DataFrame:
    """Stream Parquet files recursively from `path`, using the table's declared schema.

    `options` are passed to the file source; use `maxBytesPerTrigger` to limit micro-batch size.
    """
    reader = spark.readStream.schema(schema_of(table)).option(
        "recursiveFileLookup", True
    )
    return reader.options(**options).parquet(path)


def start_step_stream(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Step], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query with trigger interval `every` (e.g. "1 minute"), or `availableNow` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}

    def run_step(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, store.step(batch_id))

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/checkpoint")
        .foreachBatch(run_step)
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    aggregated_df: DataFrame,
    store: Store,
    table: str,
    keys: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming aggregation that upserts the groups each micro-batch changed."""

    def upsert_batch(batch_df: DataFrame, step: Step) -> None:
        if step.wrote(table):
            # Already committed, but Spark only updates its state store if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        step.upsert(table, batch_df, keys)

    return start_step_stream(
        aggregated_df, store, upsert_batch, every, output_mode="update"
    )


def keep_running(
    start: Callable[[], StreamingQuery], delays: Sequence[float] = RETRY_DELAYS
) -> None:
    """Run a query to termination, restarting on failure until a micro-batch exhausts its retries."""
    n_retries = 0
    while True:
        query = start()
        try:
            query.awaitTermination()
            return
        except StreamingQueryException:
            if query.recentProgress:
                n_retries = 0
            if n_retries == len(delays):
                raise
            logger.exception(
                "Stream failed; restarting in %s seconds", delays[n_retries]
            )
            time.sleep(delays[n_retries])
            n_retries += 1
