"""Maintenance jobs for the change log, the code catalog and the `current_rows` table."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.codes import SETTLED_STATUSES, Status
from logferry.functions.times import timestamp_lit
from logferry.operators import versions, wire
from logferry.operators.joins import anti_join_after_split, split_by_keys
from logferry.operators.seeding import REQUIRED_STATUSES, seed_statuses
from logferry.operators.selection import filter_by_status, with_company_id
from logferry.plans import state
from logferry.schema import RECORD_FIELDS
from logferry.sources.store import Step, Store
from logferry.sources.tables import Tables

DEFAULT_RETENTION = timedelta(days=30)


def seed_catalog(
    tables: Tables, step: Step, labels: Mapping[int, str] = REQUIRED_STATUSES
) -> DataFrame:
    """Write `code_catalog` with any missing statuses inserted, labeled and flagged as `added`."""
    stored_catalog = step.past.latest("code_catalog")
    catalog = tables.code_catalog if stored_catalog is None else stored_catalog
    return step.write("code_catalog", seed_statuses(catalog, labels))


def requeue_lost(tables: Tables, step: Step) -> DataFrame:
    """Reset records that were sent but never received to READY so that they are resent.

    Records in a valid delivery awaiting import are flagged `in_flight` and left unchanged. Writes
    and returns `missing_records`, and also writes `status_changes` and the updated `change_log`.
    """
    tables = state.with_current_catalog(tables, step.past)
    catalog = tables.catalog
    sent = state.load_records_by_status(
        tables, step.past, Status.CLAIMED, Status.TO_PROCESS
    )
    pending_batches = _filter_pending_deliveries(tables.change_batches, step.past)
    pending_records = wire.explode_elements(
        wire.validate_batches(pending_batches, RECORD_FIELDS)
    )
    in_flight = F.col("landed").isNotNull()
    old_code = catalog.code_of("status_id")
    sent_with_company = with_company_id(wire.drop_nil_ids(sent), tables.branches)
    missing = (
        anti_join_after_split(
            sent_with_company,
            state.load_current_inbox(tables, step.past),
            ["record_id"],
        )
        .join(
            pending_records.groupBy("record_id").agg(F.count("*").alias("landed")),
            "record_id",
            "left",
        )
        .select(
            "record_id",
            "company_id",
            old_code.alias("old_code"),
            in_flight.alias("in_flight"),
            F.when(in_flight, old_code).otherwise(Status.READY.value).alias("new_code"),
        )
    )
    missing = step.write("missing_records", missing)
    lost = missing.filter(~F.col("in_flight")).withColumn(
        "status_id", catalog.id_of(Status.READY)
    )
    state.write_status_changes(step, lost, tables)
    return missing


def archive_settled_records(
    tables: Tables,
    step: Step,
    now: datetime,
    retention: timedelta = DEFAULT_RETENTION,
    log: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Move settled records past the retention period to `archive`, partitioned by `archive_day`.

    The remaining `change_log` is written only after the archive. Returns both stored tables. If the
    previous step wrote the full current log, pass it as `log` to avoid rebuilding it.
    """
    tables = state.with_current_catalog(tables, step.past)
    log = state.load_current_log(tables, step.past) if log is None else log
    is_old = F.col("created_at").isNotNull() & (
        F.col("created_at") < timestamp_lit(now - retention)
    )
    is_expired = tables.catalog.matches("status_id", *SETTLED_STATUSES) & is_old
    expired = log.filter(is_expired).withColumn(
        "archive_day", F.col("created_at").cast("date")
    )
    # Rebalance to avoid small files while still splitting a very large day across many tasks.
    archive = step.write(
        "archive", expired.hint("rebalance", "archive_day"), ["archive_day"]
    )
    return archive, step.write("change_log", log.filter(~is_expired))


def merge_received_records(tables: Tables, step: Step) -> DataFrame:
    """Upsert unprocessed inbox records into a new copy of `current_rows`, keeping the old one.

    The first run initializes the table from the already processed records. Unprocessed records that
    are not a valid version of a business row are written to `unmergeable_records`.
    """
    tables = state.with_current_catalog(tables, step.past)
    inbox = state.load_current_inbox(tables, step.past)
    catalog = tables.catalog
    target = step.past.latest("current_rows")
    if target is None:
        processed = filter_by_status(
            inbox, catalog, Status.SYNCHRONIZED, Status.PROCESSED
        )
        initial_rows = versions.get_latest_versions(processed, tables.branches)
        target = step.store.step(state.INITIAL_STEP).write("current_rows", initial_rows)

    incoming = filter_by_status(inbox, catalog, Status.TO_PROCESS)
    mergeable_ids = versions.get_row_versions(incoming, tables.branches).select(
        "record_id"
    )
    merged = versions.merge_versions(
        target, versions.get_latest_versions(incoming, tables.branches)
    )
    unmergeable = incoming.join(mergeable_ids, "record_id", "left_anti")
    outputs = step.write_all(
        {"current_rows": merged, "unmergeable_records": unmergeable}
    )
    return outputs["current_rows"]


def _filter_pending_deliveries(deliveries: DataFrame, store: Store) -> DataFrame:
    """Return all deliveries awaiting import, possibly with a few false positives.

    An imported delivery's records are already in the inbox, so reparsing it would find no missing
    records. Only batch ids and body hashes are compared, so the bodies are not shuffled.
    """
    received = store.appended("received_changes")
    if received is None:
        return deliveries
    incomplete_steps = set(store.steps("received_changes")) - set(store.steps("inbox"))
    imported = received.filter(~F.col("step").isin(incomplete_steps))
    pending = anti_join_after_split(
        wire.with_body_hash(deliveries), imported, wire.DELIVERY_KEY
    )
    return split_by_keys(deliveries, pending, "batch_id")[0]
