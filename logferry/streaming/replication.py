"""Streaming versions of the export, import and handshake jobs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logferry.codes import Status
from logferry.operators import handshake, versions
from logferry.operators.selection import DEFAULT_BATCH_SIZE, Quota, filter_by_status
from logferry.plans import state
from logferry.plans.export import run_export
from logferry.plans.handshake import answer_questions, apply_answers
from logferry.plans.ingest import run_import
from logferry.schema import BUSINESS_KEY
from logferry.sources.scratch import materialize
from logferry.sources.store import Step, Store
from logferry.sources.tables import Tables
from logferry.streaming.runner import start_step_stream


def start_export(
    changes: DataFrame,
    store: Store,
    tables: Tables,
    batch_size: int = DEFAULT_BATCH_SIZE,
    every: str | None = None,
) -> StreamingQuery:
    """Export incoming changes as compacted batches; see `run_export` for the outputs.

    Each micro-batch is fully drained, because a file stream doesn't trigger again for unprocessed
    rows. A record that is redelivered after being claimed is not claimed again.
    """
    quota = Quota(batch_size, drain=True)

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        run_export(
            tables.replace(change_log=batch_df),
            step,
            quota,
            datetime.now(),
            write_log=False,
        )

    return start_step_stream(
        filter_by_status(changes, tables.catalog, Status.READY),
        store,
        process_batch,
        every,
    )


def start_import(
    deliveries: DataFrame, store: Store, tables: Tables, every: str | None = None
) -> StreamingQuery:
    """Import incoming deliveries, using the stored inbox to detect replays; see `run_import`."""

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        run_import(tables, step, batch_df, datetime.now())

    return start_step_stream(deliveries, store, process_batch, every)


def start_handshake(
    ack_batches: DataFrame,
    store: Store,
    tables: Tables,
    missing: Status = Status.TO_PROCESS,
    every: str | None = None,
) -> StreamingQuery:
    """Answer incoming handshake questions from the current inbox and update the senders' statuses."""

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        answers_df = answer_questions(tables, step, batch_df, missing)
        state.write_status_changes(
            step, handshake.get_latest_answers(answers_df, tables.change_log)
        )

    return start_step_stream(
        handshake.filter_by_kind(ack_batches, handshake.QUESTION),
        store,
        process_batch,
        every,
    )


def start_apply_answers(
    ack_batches: DataFrame, store: Store, tables: Tables, every: str | None = None
) -> StreamingQuery:
    """Apply incoming answers without letting a late one overwrite a newer one; see `apply_answers`."""

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        apply_answers(tables, step, batch_df, write_log=False)

    return start_step_stream(
        handshake.filter_by_kind(ack_batches, handshake.ANSWER),
        store,
        process_batch,
        every,
    )


def start_current_rows(
    records: DataFrame, store: Store, tables: Tables, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each business key in a micro-batch into `current_rows`.

    The stored table is the only state, and only its keys and version numbers are read. Tombstones
    are retained, so a late-arriving older version cannot restore a deleted row.
    """

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        latest_df = materialize(
            versions.get_latest_versions(batch_df, tables.branches), "versions"
        )
        existing_df = step.past.merged("current_rows", BUSINESS_KEY)
        if existing_df is not None:
            latest_df = versions.filter_newer_versions(latest_df, existing_df)
        step.upsert("current_rows", latest_df, BUSINESS_KEY)

    return start_step_stream(records, store, process_batch, every)
