"""Streaming queries, backfilled from stored tables in several chunks with restarts in between."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.operators.export import next_code
from logferry.operators.links import STATE_COLUMNS
from logferry.operators.wire import explode_manifests
from logferry.plans import state
from logferry.schema import BUSINESS_KEY
from logferry.sources.tables import Source, Tables
from logferry.streaming import links, monitors, replication, service
from logferry.streaming.backfill import (
    N_ARRIVALS,
    run_backfill,
    split_by_range,
    resume_backfill,
    split_unordered,
)

_TELEMETRY_TABLES = ["link_probes", "link_transmissions"]


def stream_export(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Export incoming changes; return each claimed record's arrival, batch and next status."""
    tables = Tables.of(spark, source)
    start_query = partial(replication.start_export, tables=tables)
    store = run_backfill(
        tables, ["change_log"], split_unordered("record_id"), start_query, out
    )
    return explode_manifests(store.appended("change_bodies")).select(
        "record_id",
        "company_id",
        F.col("step").alias("arrival_no"),
        "batch_no",
        next_code().alias("next_code"),
    )


def stream_import(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Import incoming deliveries and return the records added to the inbox."""
    tables = Tables.of(spark, source)
    start_query = partial(replication.start_import, tables=tables)
    arrivals = split_by_range(tables.change_batches, "batch_id")
    store = run_backfill(tables, ["change_batches"], arrivals, start_query, out)
    return (
        store.appended("inbox").filter(F.col("step") != state.INITIAL_STEP).drop("step")
    )


def stream_handshake(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Answer incoming questions and return each answered record's old and new status."""
    tables = Tables.of(spark, source)
    start_query = partial(replication.start_handshake, tables=tables)
    store = run_backfill(
        tables, ["ack_batches"], split_unordered("batch_id"), start_query, out
    )
    answers = explode_manifests(store.appended("answer_bodies"))
    question_counts = answers.groupBy("record_id").agg(
        F.count("*").alias("times_asked")
    )
    old_statuses = tables.change_log.select(
        "record_id", F.col("status_id").alias("old_status_id")
    )
    new_statuses = store.merged("status_changes", ["record_id"])
    return old_statuses.join(new_statuses, "record_id").join(
        question_counts, "record_id"
    )


def stream_apply_answers(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Apply incoming answers in any order and return each answered record's effective answer."""
    tables = Tables.of(spark, source)
    start_query = partial(replication.start_apply_answers, tables=tables)
    store = run_backfill(
        tables, ["ack_batches"], split_unordered("batch_id"), start_query, out
    )
    applied_answers = store.merged("applied_answers", ["record_id"])
    return applied_answers.select("record_id", "status_id", "batch_id")


def stream_current_rows(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Maintain the latest version of each business row and return the non-deleted rows."""
    tables = Tables.of(spark, source)
    start_query = partial(replication.start_current_rows, tables=tables)
    store = run_backfill(
        tables, ["inbox"], split_unordered("record_id"), start_query, out
    )
    return (
        store.merged("current_rows", BUSINESS_KEY)
        .filter(~F.col("deleted"))
        .drop("deleted")
    )


def stream_link_state(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Update each link's controller state from telemetry and return the final state."""
    tables = Tables.of(spark, source)
    arrivals = split_by_range(tables.link_probes, "seq")
    store = run_backfill(
        tables, _TELEMETRY_TABLES, arrivals, links.start_link_states, out
    )
    return store.latest("link_states").select("link_id", *STATE_COLUMNS, "last_seq")


def stream_link_down_alerts(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Alert when a link fails three consecutive probes and when it recovers; return all alerts."""
    tables = Tables.of(spark, source)
    arrivals = split_by_range(tables.link_probes, "seq")
    store = run_backfill(
        tables, ["link_probes"], arrivals, links.start_link_alerts, out
    )
    return store.appended("link_alerts").drop("step")


def stream_delivery_watch(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Match exports to imports in the audit stream and return each export's final outcome."""
    tables = Tables.of(spark, source)
    start_query = partial(monitors.start_delivery_watch, tables=tables)
    store = run_backfill(
        tables, ["record_audit"], split_unordered("audit_id"), start_query, out
    )
    return store.merged("delivery_outcomes", ["audit_id"])


def stream_run_health(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Count incoming sync runs and return the counts per company and hour."""
    tables = Tables.of(spark, source)
    start_query = partial(monitors.start_run_health, tables=tables)
    store = run_backfill(
        tables, ["run_log"], split_unordered("run_id"), start_query, out
    )
    return store.merged("run_health", monitors.HEALTH_KEY)


def stream_adaptive_sync(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    n_arrivals: int = N_ARRIVALS,
) -> DataFrame:
    """Run the full service until all available links are drained; return each company's cycles.

    The recorded telemetry is replayed in `n_arrivals` chunks, one per cycle. Link states don't
    change after that, so all remaining cycles run in a single pass.
    """
    tables = Tables.of(spark, source)
    start_query = partial(service.start_service, tables=tables)
    arrivals = split_by_range(tables.link_probes, "seq", n_arrivals)
    store = run_backfill(tables, _TELEMETRY_TABLES, arrivals, start_query, out)
    resume_backfill(store, _TELEMETRY_TABLES, partial(start_query, catch_up=True))
    cycles = store.appended("cycles").withColumn(
        "cycle_no", F.col("step") + F.col("batch_no")
    )
    return cycles.drop("step", "batch_no")
