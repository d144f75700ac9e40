"""Streaming monitors for the run log and the audit trail."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logferry.codes import Status
from logferry.operators.joins import join_lookup
from logferry.operators.selection import filter_by_status
from logferry.reports.deliveries import match_exports_to_imports
from logferry.reports.runs import compute_hourly_health
from logferry.sources.store import Step, Store
from logferry.sources.tables import Tables
from logferry.streaming.runner import start_step_stream, start_upsert_stream

HEALTH_KEY = ("company_id", "hour_start")


def start_run_health(
    runs: DataFrame, store: Store, tables: Tables, every: str | None = None
) -> StreamingQuery:
    """Upsert changed hourly counts into `run_health`, no matter how late the data arrives."""
    health_df = compute_hourly_health(tables.replace(run_log=runs))
    return start_upsert_stream(health_df, store, "run_health", HEALTH_KEY, every)


def start_delivery_watch(
    audit_rows: DataFrame, store: Store, tables: Tables, every: str | None = None
) -> StreamingQuery:
    """Upsert `delivery_outcomes`, which records whether each exported record arrived on time.

    Export and import rows are retained in `watched_rows`, since either may arrive first and a later
    row can be a better match. Only records present in the current micro-batch are rematched.
    """
    catalog = tables.catalog

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        audit_df = step.write("watched_rows", batch_df)
        previous_df = step.past.appended("watched_rows")
        if previous_df is not None:
            history_df = previous_df.drop("step")
            record_ids_df = audit_df.select("record_id").distinct()
            audit_df = audit_df.unionByName(
                join_lookup(history_df, record_ids_df, "record_id", salt_by="audit_id")
            )
        step.upsert(
            "delivery_outcomes",
            match_exports_to_imports(audit_df, catalog),
            ["audit_id"],
        )
        step.pack_if_due("watched_rows")

    filtered_df = filter_by_status(audit_rows, catalog, Status.READY, Status.TO_PROCESS)
    projected_df = filtered_df.select(
        "audit_id", "record_id", "status_id", "created_at"
    )
    return start_step_stream(projected_df, store, process_batch, every)
