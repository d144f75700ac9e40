"""State that jobs persist in the store for later steps.

The input tables are immutable. The store holds the changes that jobs have made on top of them:
loaded records, status changes, archived records, seeded codes, the inbox with all its appends, and
processed batches. This module is the only place that combines the two.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.codes import SETTLED_STATUSES, Status
from logferry.frames import union_all
from logferry.operators.joins import (
    broadcast_if_small,
    anti_join_after_split,
    is_broadcastable,
    join_derived,
    prefilter_by_keys,
    split_by_keys,
    thin_to,
    anti_join_by_keys,
)
from logferry.operators.statuses import update_statuses_by_join, update_statuses
from logferry.operators.wire import deduplicate_batches, validate_batches
from logferry.schema import Field, schema_of
from logferry.sources.scratch import materialize
from logferry.sources.store import Step, Store
from logferry.sources.tables import Tables

# The receiver's initial inbox is stored in a step that precedes the first one.
INITIAL_STEP = -1


def load_current_tables(tables: Tables, store: Store) -> Tables:
    """Return the tables with all stored changes applied, for reports and other readers."""

    def read_table(name: str) -> DataFrame:
        if name == "change_log":
            return load_current_log(tables, store)
        if name == "inbox":
            return load_current_inbox(tables, store)
        if (
            name in ("run_log", "record_audit")
            and (appended := store.appended(name)) is not None
        ):
            return tables.read(name).unionByName(appended.select(schema_of(name).names))
        return with_current_catalog(tables, store).read(name)

    return Tables(tables.spark, read_table)


def with_post_archive_log(
    tables: Tables, step: Step, archive: DataFrame, live_log: DataFrame
) -> Tables:
    """Return tables that let later steps start from the `live_log` written along with `archive`.

    `load_current_log` excludes archived records by id, so the stored log can replace it only if
    every archived record has a non-null id that no other record shares. Otherwise `tables` is
    returned unchanged.
    """
    archived_ids = archive.select("record_id")
    candidates = (
        live_log
        if is_broadcastable(archived_ids)
        else split_by_keys(live_log, archived_ids)[0]
    )
    conflicting_ids = candidates.select("record_id").join(
        broadcast_if_small(archived_ids), "record_id"
    )
    if (previous_archive := load_archived_records(step.past)) is not None:
        # A record that shares an id with an earlier archive is already missing from `live_log`.
        candidate_ids = thin_to(
            load_all_records(tables, step.past).select("record_id"), previous_archive
        )
        duplicates = candidate_ids.groupBy("record_id").count().filter("count > 1")
        conflicting_ids = conflicting_ids.unionByName(duplicates.select("record_id"))
    if not conflicting_ids.unionByName(
        archived_ids.filter(F.isnull("record_id"))
    ).isEmpty():
        return tables
    current = with_current_catalog(tables, step.past).replace(change_log=live_log)
    return Tables(tables.spark, current.read, as_of_step=step.number)


def get_unapplied_steps(tables: Tables, store: Store) -> Store:
    """Restrict the store to the steps not yet reflected in the tables' log and catalog."""
    return replace(store, after=tables.as_of_step)


def with_current_catalog(tables: Tables, store: Store) -> Tables:
    """Return the tables with the store's latest seeded `code_catalog`, if there is one."""
    seeded = get_unapplied_steps(tables, store).latest("code_catalog")
    return (
        tables if seeded is None else tables.replace(code_catalog=seeded.drop("added"))
    )


def load_all_records(tables: Tables, store: Store) -> DataFrame:
    """Return every captured or loaded record, archived or not, with its original status."""
    log = tables.change_log
    loaded = get_unapplied_steps(tables, store).appended("loaded_changes")
    if loaded is None:
        return log
    existing_ids, _ = split_by_keys(log.select("record_id"), loaded)
    return log.unionByName(anti_join_by_keys(loaded.drop("step"), existing_ids))


def load_archived_records(store: Store) -> DataFrame | None:
    """Return all archived records, or None if nothing has been archived yet."""
    return store.appended("archive", schema_of("change_log"))


def load_current_log(
    tables: Tables, store: Store, record_ids: DataFrame | None = None
) -> DataFrame:
    """Return the unarchived records with the store's status changes applied.

    Passing `record_ids` is much cheaper, but the result is then valid only for a join on those ids.
    """
    store = get_unapplied_steps(tables, store)
    log = load_all_records(tables, store)
    changes = store.merged("status_changes", ["record_id"])
    live_log = _exclude_archived(
        log if record_ids is None else thin_to(log, record_ids), store
    )
    if changes is None:
        return live_log
    if record_ids is not None:
        return update_statuses_by_join(live_log, prefilter_by_keys(changes, record_ids))
    unmerged_changes = (
        None if is_broadcastable(changes) else store.unmerged("status_changes")
    )
    return update_statuses(live_log, prefilter_by_keys(changes, log), unmerged_changes)


def load_records_by_status(
    tables: Tables, store: Store, *statuses: Status, record_ids: DataFrame | None = None
) -> DataFrame:
    """Return the current log's records with one of the statuses, without building the full log.

    The log is filtered during the scan, and records whose status never changed aren't shuffled.
    If `record_ids` is given, the result only has to cover those ids, and nearly all other records
    are dropped before any shuffle.
    """
    store = get_unapplied_steps(tables, store)
    log = load_all_records(tables, store)
    changes = store.merged("status_changes", ["record_id"])
    if record_ids is not None:
        log, _ = split_by_keys(log, record_ids)
    if set(statuses) & set(SETTLED_STATUSES):
        log = _exclude_archived(log, store)
    matches_status = tables.catalog.matches("status_id", *statuses)
    if changes is None:
        return log.filter(matches_status)
    if is_broadcastable(changes):
        if not has_status_change_to(tables, store, *statuses):
            return anti_join_by_keys(log.filter(matches_status), changes)
        # Other statuses only exclude a record, so null out their GUIDs to shrink the broadcast.
        masked_changes = changes.withColumn(
            "status_id", F.when(matches_status, F.col("status_id"))
        )
        return update_statuses_by_join(log, masked_changes).filter(matches_status)
    unmerged_changes = store.unmerged("status_changes")
    if not has_status_change_to(tables, store, *statuses):
        # Any change excludes a record, so the history needs no merging. Scan it once for the ids
        # that may be in this log, which are very few for a streaming micro-batch.
        initial_matches = log.filter(matches_status)
        changed_ids = materialize(
            thin_to(unmerged_changes.select("record_id"), initial_matches), "gone"
        )
        return anti_join_by_keys(initial_matches, changed_ids)
    maybe_removed, unchanged = split_by_keys(
        log.filter(matches_status), unmerged_changes
    )
    maybe_added, _ = split_by_keys(
        log.filter(~matches_status), unmerged_changes.filter(matches_status)
    )
    changes = prefilter_by_keys(changes, log if record_ids is None else record_ids)
    updated = update_statuses_by_join(maybe_removed.unionByName(maybe_added), changes)
    return unchanged.unionByName(updated.filter(matches_status))


def has_status_change_to(tables: Tables, store: Store, *statuses: Status) -> bool:
    """Check whether any stored change sets one of the statuses. `status_changes` must exist."""
    matches_status = tables.catalog.matches("status_id", *statuses)
    return not store.unmerged("status_changes").filter(matches_status).isEmpty()


def load_current_inbox(tables: Tables, store: Store) -> DataFrame:
    """Return the stored inbox, or the input inbox if nothing has been imported yet."""
    stored_inbox = store.appended("inbox")
    return tables.inbox if stored_inbox is None else stored_inbox.drop("step")


def write_status_changes(
    step: Step,
    changes: DataFrame,
    tables: Tables | None = None,
    **extra_outputs: DataFrame,
) -> None:
    """Write new statuses to `status_changes`, along with any tables in `extra_outputs`.

    The cost is proportional to the number of changes. If `tables` is given, the updated
    `change_log` is also written in full, for readers that need a single plain table. Changes from
    all steps are merged before the join with the log, so each payload is shuffled at most once.
    """
    step.write_all(
        {"status_changes": changes.select("record_id", "status_id"), **extra_outputs}
    )
    step.snapshot_if_due("status_changes", ["record_id"])
    if tables is not None:
        step.write("change_log", load_current_log(tables, step.next.past))


def initialize_inbox(tables: Tables, store: Store) -> None:
    """Copy the input inbox to the store unless it is already there. Later steps append to it."""
    store.step(INITIAL_STEP).write("inbox", tables.inbox)


def ingest_batches(
    step: Step, table: str, batches: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Deduplicate, validate and store the batches that no earlier step has received.

    All other outputs of the step derive from this table, so bodies are parsed once, and files that
    land between an interruption and the rerun are deferred to the next step. A batch is a duplicate
    only if its body also matches, so none is lost when two routes use the same batch id.
    """
    new_batches = deduplicate_batches(
        batches.select("batch_id", "body"), step.past.appended(table)
    )
    received = step.write(table, validate_batches(new_batches, fields))
    step.pack_if_due(table)
    return received


def get_max_batch_id(*dfs: DataFrame | None) -> int:
    """Return the highest `batch_id` across the DataFrames, ignoring None, or 0 if there is none."""
    batch_ids = [df.select("batch_id") for df in dfs if df is not None]
    return (
        (union_all(batch_ids).agg(F.max("batch_id")).first()[0] or 0)
        if batch_ids
        else 0
    )


def get_last_delivery_id(tables: Tables, step: Step) -> int:
    """Return the highest delivery id before this step, including deliveries that added no records.

    The result is checkpointed in `last_delivery`, so the next call scans only the steps since then.
    """
    past = step.past
    sources = [past.appended("inbox"), past.appended("received_changes")]
    if checkpoints := past.steps("last_delivery"):
        recent = [
            df.filter(F.col("step") >= checkpoints[-1])
            for df in sources
            if df is not None
        ]
        sources = [past.latest("last_delivery"), *recent]
    elif sources[0] is None:
        sources[0] = tables.inbox
    batch_ids = union_all(df.select("batch_id") for df in sources if df is not None)
    return (
        step.write(
            "last_delivery", batch_ids.agg(F.max("batch_id").alias("batch_id"))
        ).first()[0]
        or 0
    )


def _exclude_archived(log: DataFrame, store: Store) -> DataFrame:
    archive = load_archived_records(store)
    if archive is None:
        return log
    if is_broadcastable(archive):
        return anti_join_by_keys(log, archive)
    # Nearly all candidates are archived, so anti-join on ids alone to avoid shuffling payloads.
    candidates, unarchived = split_by_keys(log, archive)
    false_positives = anti_join_after_split(
        candidates.select("record_id"), archive, ["record_id"]
    ).distinct()
    return unarchived.unionByName(
        join_derived(candidates, false_positives, ["record_id"])
    )
