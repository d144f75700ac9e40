"""Replication jobs: export, import, handshake, full round trips and maintenance."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.codes import Status
from logferry.frames import union_all
from logferry.operators import audit, export, handshake, wire
from logferry.operators.joins import join_derived, thin_to
from logferry.operators.selection import DEFAULT_BATCH_SIZE, Quota, with_company_id
from logferry.plans import maintenance, senders, state
from logferry.plans.catch_up import run_catch_up
from logferry.plans.daily import run_daily
from logferry.plans.export import run_export
from logferry.plans.handshake import (
    answer_questions,
    apply_answers,
    ask_questions,
    run_handshake,
)
from logferry.plans.ingest import run_import
from logferry.plans.links import run_adaptive_export, run_adaptive_handshake
from logferry.plans.repair import run_repair
from logferry.plans.round_trip import run_resend, run_round_trip
from logferry.plans.transfer import landed
from logferry.queries.common import AS_OF, init_job
from logferry.schema import RECORD_COLUMNS, RECORD_FIELDS
from logferry.session import run_concurrently
from logferry.sources.store import Step, Store
from logferry.sources.tables import Source, Tables


def export_cycle(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    company_id: int | None = None,
) -> DataFrame:
    """Export each company's oldest unsent changes and return the shipped records in wire format."""
    tables, step = init_job(spark, source, out)
    run_export(tables, step, Quota(batch_size, company_id), AS_OF)
    bodies = step.read("change_bodies").select("company_id", "body")
    return wire.explode_elements(
        wire.validate_batches(bodies, RECORD_FIELDS), ["company_id"]
    )


def drain_backlog(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Drain all backlogs as repeated cycles would; return each record's batch and next status."""
    tables, step = init_job(spark, source, out)
    claimed = run_export(tables, step, Quota(batch_size, drain=True), AS_OF)
    next_code = export.next_code().alias("next_code")
    return claimed.select("record_id", "company_id", "batch_no", next_code, "pos")


def adaptive_export_cycle(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Export up to each link's limit; return each claimed record's batch size and next status."""
    tables, step = init_job(spark, source, out)
    claimed = run_adaptive_export(tables, step, AS_OF)
    next_code = export.next_code().alias("next_code")
    return claimed.select("record_id", "company_id", "batch_size", next_code, "pos")


def export_record_audit(
    spark: SparkSession, source: Source, out: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Write and return an export audit row per shipped record of each company with an open run."""
    tables, step = init_job(spark, source, out)
    catalog = tables.catalog
    claimed = export.claim_records(tables.change_log, tables.branches, catalog, Quota())
    open_runs = audit.get_latest_open_runs(tables.run_log, tables.interfaces, catalog)
    shipped = export.compact_batch(claimed)
    audit_rows = audit.build_export_audit(
        shipped, open_runs, now, step.number, "company_id"
    )
    return step.write("record_audit", audit_rows).select(
        "record_id",
        "company_id",
        "audit_id",
        "run_id",
        "status_id",
        "created_by",
        "created_at",
    )


def import_cycle(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Import all pending deliveries and return the inbox, with `is_new` set on added records."""
    tables, step = init_job(spark, source, out)
    run_import(tables, step, tables.change_batches, AS_OF)
    is_new = (F.col("step") == step.number).alias("is_new")
    return step.store.appended("inbox").select(*RECORD_COLUMNS, "batch_id", is_new)


def import_record_audit(
    spark: SparkSession, source: Source, out: str | None = None, now: datetime = AS_OF
) -> DataFrame:
    """Write and return an import audit row per delivered record, including replays."""
    tables, step = init_job(spark, source, out)
    valid = wire.get_valid_elements(
        wire.validate_batches(tables.change_batches, RECORD_FIELDS)
    )
    deduplicated = valid.select(*wire.DELIVERY_KEY, "pos", "record_id").distinct()
    audit_rows = audit.build_import_audit(
        deduplicated, tables.catalog, now, "batch_id", "pos"
    )
    stored = step.write("record_audit", audit_rows)
    audit_columns = [
        "audit_id",
        "run_id",
        "record_id",
        "status_id",
        "created_by",
        "created_at",
    ]
    return stored.select("batch_id", "pos", *audit_columns)


def handshake_cycle(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    company_id: int | None = None,
    missing: Status = Status.TO_PROCESS,
) -> DataFrame:
    """Confirm each company's oldest unconfirmed records and return the receiver's answers."""
    tables, step = init_job(spark, source, out)
    answers = run_handshake(tables, step, Quota(batch_size, company_id), missing)
    status_code = tables.catalog.code_of("status_id").alias("status_code")
    return answers.select(
        "record_id", "company_id", "pos", "at_receiver", "status_id", status_code
    )


def adaptive_handshake_cycle(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Confirm as many records as each company's link allows and return the receiver's answers."""
    answers = run_adaptive_handshake(*init_job(spark, source, out))
    return answers.select("record_id", "company_id", "batch_size", "status_id")


def ask_handshake_questions(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    company_id: int | None = None,
) -> DataFrame:
    """Write each company's handshake question body and return the records it queries."""
    questions = ask_questions(
        *init_job(spark, source, out), Quota(batch_size, company_id)
    )
    return questions.select("company_id", "pos", "record_id", "status_id")


def answer_handshake_questions(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Answer all pending question bodies using the inbox and return one answer per question."""
    tables, step = init_job(spark, source, out)
    bodies = handshake.filter_by_kind(tables.ack_batches, handshake.QUESTION)
    answers = answer_questions(tables, step, bodies)
    return answers.select("batch_id", "pos", "record_id", "status_id")


def apply_handshake_answers(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Merge all pending answers into the change log and return each record's resulting status."""
    tables, step = init_job(spark, source, out)
    applied = apply_answers(
        tables, step, handshake.filter_by_kind(tables.ack_batches, handshake.ANSWER)
    )
    answer_details = applied.select(
        "record_id",
        F.col("batch_id").alias("answer_batch_id"),
        handshake.is_status_change().alias("changed"),
    )
    statuses = step.read("change_log").select("record_id", "status_id")
    return statuses.join(answer_details, "record_id", "left").fillna({"changed": False})


def sync_round_trip(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Run one round of export, import and handshake, and return each record's resulting state."""
    tables, step = init_job(spark, source, out)
    result = run_round_trip(tables, step, Quota(), AS_OF)
    code = tables.catalog.code_of("status_id")
    true_lit = F.lit(True)
    inbox = state.load_current_inbox(tables, step.store)
    state_dfs = [
        result.last_step.read("change_log").select(
            "record_id", code.alias("sender_code")
        ),
        inbox.select(
            "record_id", code.alias("receiver_code"), true_lit.alias("at_receiver")
        ),
        export.compact_batch(result.claim).select(
            "record_id", true_lit.alias("shipped")
        ),
    ]
    by_record = union_all(state_dfs).groupBy("record_id")
    return by_record.agg(
        *(F.max(name).alias(name) for name in ("sender_code", "receiver_code")),
        *((F.count(name) > 0).alias(name) for name in ("shipped", "at_receiver")),
    )


def sync_until_settled(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Replicate and resend until no work remains, and return each open record's final status."""
    tables, step = init_job(spark, source, out)
    final_code = tables.catalog.code_of("status_id").alias("final_code")
    return run_catch_up(tables, step).select(
        "record_id", final_code, "claim_round", "at_receiver"
    )


def resend_handshake_cycle(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    company_id: int | None = None,
) -> DataFrame:
    """Requeue lost records via a handshake, then export; return the records either job affected."""
    tables, step = init_job(spark, source, out)
    answers, claimed = run_resend(tables, step, Quota(batch_size, company_id), AS_OF)
    keys = ["record_id", "company_id"]
    affected = answers.select(*keys, "at_receiver").join(
        claimed.drop("status_id"), keys, "full"
    )
    return affected.join(
        step.store.merged("status_changes", ["record_id"]), "record_id"
    ).select(
        *keys,
        F.isnotnull("at_receiver").alias("answered"),
        F.col("at_receiver").eqNullSafe(False).alias("lost"),
        F.isnotnull("superseded").alias("claimed"),
        "pos",
        tables.catalog.code_of("status_id").alias("final_code"),
    )


def repair_replica(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Resend the latest version of each row that is stale at the receiver; return the outcomes."""
    return run_repair(*init_job(spark, source, out), AS_OF)


def maintain_and_sync(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    now: datetime = AS_OF,
    retention: timedelta = maintenance.DEFAULT_RETENTION,
) -> DataFrame:
    """Run daily maintenance and one round trip, and return each record's resulting state."""
    tables, step = init_job(spark, source, out)
    missing, result = run_daily(tables, step, now, retention)
    updated = state.load_current_tables(tables, step.store)
    code = updated.catalog.code_of("status_id")
    true_lit = F.lit(True)
    records_by_location = {
        "live": result.last_step.read("change_log"),
        "archive": state.load_archived_records(step.store),
    }
    state_dfs = [
        *(
            records.select(
                "record_id", F.lit(location).alias("place"), code.alias("sender_code")
            )
            for location, records in records_by_location.items()
        ),
        updated.inbox.select(
            "record_id", code.alias("receiver_code"), true_lit.alias("at_receiver")
        ),
        missing.filter(~F.col("in_flight")).select(
            "record_id", true_lit.alias("requeued")
        ),
        export.compact_batch(result.claim).select(
            "record_id", true_lit.alias("shipped")
        ),
    ]
    by_record = union_all(state_dfs).groupBy("record_id")
    return by_record.agg(
        *(
            F.max(name).alias(name)
            for name in ("place", "sender_code", "receiver_code")
        ),
        *(
            (F.count(name) > 0).alias(name)
            for name in ("requeued", "shipped", "at_receiver")
        ),
    )


def multi_sender_sync(
    spark: SparkSession, source: Source, out: str | None = None, n_senders: int = 3
) -> DataFrame:
    """Replicate from independent senders, sharded by company, and return the shipped records."""
    tables, step = init_job(spark, source, out)
    landing = Store(spark, f"{step.store.root}/landing")
    company_log = with_company_id(tables.change_log, tables.branches)

    def build_sender_args(
        sender_id: int, step_number: int
    ) -> tuple[Tables, Step, Store, str]:
        sender_log = company_log.filter(
            F.pmod("company_id", F.lit(n_senders)) == sender_id
        )
        sender_step = Store(spark, f"{step.store.root}/senders/{sender_id}").step(
            step_number
        )
        sender_tables = tables.replace(change_log=sender_log.select(*RECORD_COLUMNS))
        return sender_tables, sender_step, landing, str(sender_id)

    sender_ids = range(n_senders)
    run_concurrently(
        spark,
        *(
            partial(senders.send_backlog, *build_sender_args(i, 0), AS_OF)
            for i in sender_ids
        ),
    )
    added = senders.process_sender_requests(tables, step, landing, AS_OF)
    reply_args = [build_sender_args(sender_id, 2) for sender_id in sender_ids]
    run_concurrently(
        spark, *(partial(senders.collect_replies, *args) for args in reply_args)
    )

    stores = [sender_step.store for _, sender_step, _, _ in reply_args]
    bodies = wire.with_body_hash(
        union_all(store.latest("change_bodies") for store in stores)
    )
    received = wire.with_body_hash(landed(landing, "change_batches"))
    delivered = join_derived(
        bodies, received.select(*wire.DELIVERY_KEY, "sender"), ["body_hash"]
    )
    shipped = export.compact_batch(wire.explode_manifests(delivered))
    logs = union_all(store.latest("change_log") for store in stores)
    return (
        shipped.select("record_id", *wire.DELIVERY_KEY, "sender")
        .join(
            thin_to(logs, export.compact_batch(wire.explode_manifests(bodies))),
            "record_id",
        )
        .join(
            added.select("record_id", F.lit(True).alias("is_new")), "record_id", "left"
        )
        .select(
            "record_id",
            F.col("sender").cast("int").alias("sender_no"),
            F.col("batch_id").alias("delivery_no"),
            F.isnotnull("is_new").alias("is_new"),
            tables.catalog.code_of("status_id").alias("sender_code"),
            audit.import_run_id().alias("run_id"),
        )
    )


def requeue_lost_records(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Requeue lost records and return all missing records, whether lost or still in flight."""
    return maintenance.requeue_lost(*init_job(spark, source, out))


def archive_settled_changes(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    now: datetime = AS_OF,
    retention: timedelta = maintenance.DEFAULT_RETENTION,
) -> DataFrame:
    """Archive settled records past the retention period and return each record's destination."""
    archive, live = maintenance.archive_settled_records(
        *init_job(spark, source, out), now, retention
    )
    return union_all(
        [
            archive.select(
                "record_id", F.lit("archive").alias("destination"), "archive_day"
            ),
            live.select("record_id", F.lit("live").alias("destination")),
        ]
    )


def merge_current_rows(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Upsert newly received changes, keeping the latest version of each business row."""
    return maintenance.merge_received_records(*init_job(spark, source, out))
