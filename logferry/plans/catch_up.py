"""Catch up after extended downtime by replicating and resending until the state converges.

The log and the inbox are each joined once at the start and written once at the end. The rounds in
between process only a narrow projection of the records that are still open.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.codes import Status
from logferry.frames import union_all
from logferry.functions.ids import is_set
from logferry.operators import export, handshake, ingest
from logferry.operators.joins import split_by_keys
from logferry.operators.selection import (
    AGE_ORDER,
    DEFAULT_BATCH_SIZE,
    filter_by_status,
    rank_by_age,
    with_company_id,
)
from logferry.operators.wire import assign_batch_ids
from logferry.plans import state
from logferry.sources.catalog import Catalog
from logferry.sources.store import Step, Store
from logferry.sources.tables import Tables

OPEN_STATUSES = (Status.READY, Status.CLAIMED)


def run_catch_up(
    tables: Tables, step: Step, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Repeat export, import and handshake until a round produces no changes.

    Each round is persisted, so a rerun resumes after the last completed one. Writes per-round
    counts to `catch_up_rounds`, appends to `inbox`, and writes `status_changes` and the final
    `change_log`. Returns the final state of every processed record.
    """
    tables = state.with_current_catalog(tables, step.past)
    catalog = tables.catalog
    is_open = catalog.matches("status_id", *OPEN_STATUSES)
    round_store = Store(tables.spark, step.folder("catch_up_work"))
    pending = round_store.step(0).write("records", _load_open_records(tables, step))
    completed = []
    for round_no in count(1):
        round_records = round_store.step(round_no).write(
            "records", _simulate_round(pending, catalog, round_no, batch_size)
        )
        counts = round_store.step(round_no).write(
            "counts", _count_outcomes(round_records)
        )
        if counts.first().n_changed == 0:
            break
        pending = round_records.filter(is_open)
        completed.append(round_records.filter(~is_open))

    final_records = union_all([*completed, round_records])
    report = round_store.appended("counts").withColumnRenamed("step", "round_no")
    state.initialize_inbox(tables, step.store)
    step.write_all(
        {
            "inbox": _build_delivered_inbox_rows(tables, step, final_records),
            "catch_up_rounds": report,
        }
    )
    state.write_status_changes(step, final_records, tables)
    return final_records


def _load_open_records(tables: Tables, step: Step) -> DataFrame:
    log = state.load_records_by_status(tables, step.past, *OPEN_STATUSES)
    records = with_company_id(log, tables.branches).select(
        "company_id",
        *AGE_ORDER,
        "table_id",
        "primary_key",
        "status_id",
        F.lit(None).cast("int").alias("claim_round"),
        F.lit(None).cast("struct<round_no: int, batch_no: bigint>").alias("delivery"),
    )
    return handshake.join_receiver_status(
        records, state.load_current_inbox(tables, step.past)
    )


def _simulate_round(
    pending: DataFrame, catalog: Catalog, round_no: int, batch_size: int
) -> DataFrame:
    """Apply one round to the open records and add flag columns for each record's outcome."""
    pending = pending.withColumn("old_status_id", F.col("status_id"))

    ready = rank_by_age(filter_by_status(pending, catalog, Status.READY))
    batches = ready.withColumn("batch_no", F.expr(f"age_rank div {batch_size}")).drop(
        "age_rank"
    )
    claimed = export.flag_superseded(batches).withColumns(
        {"status_id": export.next_status(catalog), "claim_round": F.lit(round_no)}
    )
    exported = union_all([claimed, filter_by_status(pending, catalog, Status.CLAIMED)])

    is_claimed = F.col("claim_round").eqNullSafe(round_no)
    is_shipped = is_claimed & ~F.col("superseded")
    is_imported = is_shipped & is_set("record_id") & ~F.col("at_receiver")
    delivery = F.struct(F.lit(round_no).alias("round_no"), "batch_no")
    imported = exported.withColumns(
        {
            "claimed": is_claimed,
            "shipped": is_shipped,
            "imported": is_imported,
            "at_receiver": F.col("at_receiver") | is_imported,
            "delivery": F.when(is_imported, delivery).otherwise(F.col("delivery")),
            "receiver_status_id": F.when(
                is_imported, catalog.id_of(Status.TO_PROCESS)
            ).otherwise(F.col("receiver_status_id")),
        }
    )

    is_awaiting_ack = catalog.matches("status_id", Status.CLAIMED) & is_set("record_id")
    ack_status = handshake.answer(catalog, missing=Status.READY)
    return imported.withColumns(
        {
            "requeued": is_awaiting_ack & ~F.col("at_receiver"),
            "status_id": F.when(is_awaiting_ack, ack_status).otherwise(
                F.col("status_id")
            ),
        }
    )


def _count_outcomes(round_records: DataFrame) -> DataFrame:
    flags = ("claimed", "shipped", "imported", "requeued")
    return round_records.agg(
        *(F.count_if(flag).alias(f"n_{flag}") for flag in flags),
        F.count_if(F.col("imported") | handshake.is_status_change()).alias("n_changed"),
    )


def _build_delivered_inbox_rows(
    tables: Tables, step: Step, final_records: DataFrame
) -> DataFrame:
    """Build inbox rows for the records delivered in any round."""
    deliveries = final_records.dropna(subset="delivery").select(
        "record_id", "company_id", "delivery"
    )
    with_batch_ids = assign_batch_ids(
        deliveries, ["delivery"], state.get_last_delivery_id(tables, step)
    )
    delivered, _ = split_by_keys(state.load_all_records(tables, step.past), deliveries)
    records = delivered.join(with_batch_ids, "record_id")
    return ingest.as_inbox_rows(export.project_export(records), tables.catalog)
