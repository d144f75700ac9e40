"""Status updates. A change record is immutable apart from its status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.operators.joins import broadcast_if_small, is_broadcastable, split_by_keys


def update_statuses(
    log: DataFrame, changes: DataFrame, changed_ids: DataFrame | None = None
) -> DataFrame:
    """Overwrite the log's `status_id` for each `record_id` in `changes`, even with null.

    `changes` must have at most one row per record. Ids missing from the log are ignored. Unchanged
    records bypass the join's shuffle. `changed_ids` is an optional, cheaper source of the same ids.
    """
    if is_broadcastable(changes):
        return update_statuses_by_join(log, changes)
    matched, unmatched = split_by_keys(
        log, changes if changed_ids is None else changed_ids
    )
    return update_statuses_by_join(matched, changes).unionByName(unmatched)


def update_statuses_by_join(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Like `update_statuses`, but with a single left join. Use it when most records change."""
    updates = broadcast_if_small(
        changes.select("record_id", F.struct("status_id").alias("update"))
    )
    status = F.coalesce("update", F.struct("status_id"))["status_id"]
    return (
        log.join(updates, "record_id", "left")
        .withColumn("status_id", status)
        .drop("update")
    )
