"""The sender's side of a delivery: claim changes, drop superseded versions, encode the rest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logferry.codes import Status
from logferry.frames import total
from logferry.functions.ids import null_to_nil
from logferry.functions.records import row_key
from logferry.operators.ordered import OrderedGroups, position
from logferry.operators.selection import (
    BATCH_KEY,
    DEFAULT_BATCH_SIZE,
    DELIVERY_ORDER,
    Quota,
    filter_by_status,
    with_company_id,
    with_delivery_position,
    select_oldest_records,
)
from logferry.operators.wire import encode_batches
from logferry.schema import RECORD_FIELDS
from logferry.sources.catalog import Catalog


def oldest_ready(
    log: DataFrame, branches: DataFrame, catalog: Catalog, quota: Quota
) -> DataFrame:
    """Each company's oldest unsent changes, cut into batches."""
    return select_oldest_records(
        filter_by_status(log, catalog, Status.READY), branches, quota
    )


def flag_superseded(
    batches: DataFrame, batch: Sequence[str] = BATCH_KEY, ignore_case: bool = False
) -> DataFrame:
    """Add `superseded`: the same batch holds a higher `origin_seq` for the record's business row.

    Ties at the top survive, as does any record without a table, a key or a sequence number.
    `ignore_case` is for senders whose databases compare keys that way.
    """
    key = row_key(ignore_case)
    newest = F.max("origin_seq").over(Window.partitionBy(*batch, "table_id", key))
    outdated = (
        F.col("table_id").isNotNull() & key.isNotNull() & (F.col("origin_seq") < newest)
    )
    return batches.withColumn("superseded", F.coalesce(outdated, F.lit(False)))


def find_duplicate_keys(
    records: DataFrame, within: Sequence[str] = BATCH_KEY
) -> DataFrame:
    """Business rows with several versions: `n_versions`, `max_seq`, and `n_outdated` below it.

    Counting by sequence number first lets a hot row shrink before it meets in one task.
    """
    row = [*within, "table_id", "row_key"]
    keyed = records.withColumn("row_key", row_key()).dropna(
        subset=["table_id", "row_key"]
    )
    n_numbered = total(F.when(F.col("origin_seq").isNotNull(), F.col("count")))
    n_newest = F.coalesce(F.max_by("count", "origin_seq"), F.lit(0))
    per_seq = keyed.groupBy(*row, "origin_seq").count()
    per_row = per_seq.groupBy(*row).agg(
        F.sum("count").alias("n_versions"),
        F.max("origin_seq").alias("max_seq"),
        (n_numbered - n_newest).alias("n_outdated"),
    )
    return per_row.filter(F.col("n_versions") > 1)


def claim_records(
    log: DataFrame, branches: DataFrame, catalog: Catalog, quota: Quota
) -> DataFrame:
    """What an export takes: the records with their batch, `superseded`, and `pos` if they ship.

    A batch that compaction has shortened is not refilled.
    """
    batches = oldest_ready(log, branches, catalog, quota)
    placed = with_delivery_position(
        flag_superseded(batches, ignore_case=quota.ignore_case), "superseded"
    )
    return placed.withColumn("pos", F.when(~F.col("superseded"), F.col("pos")))


def compact_batch(claim: DataFrame) -> DataFrame:
    """The claimed records that ship."""
    return claim.filter(~F.col("superseded"))


def next_code() -> Column:
    """The status code that a claimed record moves to."""
    return F.when(F.col("superseded"), Status.PROCESSED.value).otherwise(
        Status.CLAIMED.value
    )


def next_status(catalog: Catalog) -> Column:
    """The status that a claimed record moves to: retired if superseded, else unconfirmed."""
    retired = catalog.id_of(Status.PROCESSED)
    claimed = catalog.id_of(Status.CLAIMED)
    return F.when(F.col("superseded"), retired).otherwise(claimed)


def project_export(records: DataFrame) -> DataFrame:
    """Records as they go on the wire, where a guid can't be null and nil stands in."""
    guids = (field.name for field in RECORD_FIELDS if field.kind == "guid")
    return records.withColumns({name: null_to_nil(name) for name in guids})


def encode_records(placed: DataFrame, manifest: Sequence[str] = ()) -> DataFrame:
    """One JSON body per batch, of the records that have a `pos`; see `encode_batches`."""
    return encode_batches(project_export(placed), BATCH_KEY, RECORD_FIELDS, manifest)


def encode_log(
    log: DataFrame, branches: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """The whole log as bodies in delivery order, whatever its statuses, with nothing compacted."""
    groups = OrderedGroups.of(
        with_company_id(log, branches), ["company_id"], DELIVERY_ORDER
    )
    placed = groups.scan(pos=position())
    return encode_records(
        placed.withColumn("batch_no", F.expr(f"pos div {batch_size}"))
    )
