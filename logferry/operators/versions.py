"""Derive the latest version and version history of business table rows from received changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.functions.records import is_deleted, payload_digest
from logferry.operators.joins import broadcast_if_small
from logferry.operators.ordered import OrderedGroups, first_after, last_before, position
from logferry.operators.selection import with_business_key
from logferry.schema import BUSINESS_KEY

_VERSION_COLUMNS = (
    "origin_seq",
    "record_id",
    "payload",
    "deleted",
)  # Compared in this order.


def get_row_versions(records: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the records that have an `origin_seq` and a complete business key."""
    return with_business_key(records.dropna(subset="origin_seq"), branches)


def get_latest_versions(records: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the latest version of each business row, keeping deletes as tombstones."""
    versions = get_row_versions(records, branches).withColumn("deleted", is_deleted())
    latest = versions.groupBy(*BUSINESS_KEY).agg(
        F.max(F.struct(*_VERSION_COLUMNS)).alias("version")
    )
    return latest.select(*BUSINESS_KEY, *_unpacked(F.col("version")))


def filter_newer_versions(incoming: DataFrame, target: DataFrame) -> DataFrame:
    """Keep the incoming latest versions that are new or newer than those in `target`.

    The payloads in `target` are not read.
    """
    join_keys = list(BUSINESS_KEY)
    version = F.struct("origin_seq", "record_id")
    matched = target.join(
        broadcast_if_small(incoming.select(join_keys)), join_keys, "left_semi"
    )
    joined = incoming.join(
        matched.select(*join_keys, version.alias("held")), join_keys, "left"
    )
    return joined.filter(F.isnull("held") | (version > F.col("held"))).drop("held")


def merge_versions(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert one table of latest versions into another, recording the `action` for every row."""
    target_versions, incoming_versions = (
        df.select(*BUSINESS_KEY, F.struct(*_VERSION_COLUMNS).alias(name))
        for df, name in ((target, "held"), (incoming, "offered"))
    )
    action = (
        F.when(F.col("held").isNull(), "inserted")
        .when(F.col("offered") > F.col("held"), "updated")
        .otherwise("kept")
    )
    return target_versions.join(incoming_versions, list(BUSINESS_KEY), "full").select(
        *BUSINESS_KEY, *_unpacked(F.greatest("held", "offered")), action.alias("action")
    )


def build_version_history(records: DataFrame, branches: DataFrame) -> DataFrame:
    """Build each business row's SCD Type 2 history, with versions valid in [`from_seq`, `to_seq`)."""
    content = F.struct(
        "record_id", is_deleted().alias("deleted"), payload_digest().alias("digest")
    )
    versions = (
        get_row_versions(records.withColumn("content", content), branches)
        .groupBy(*BUSINESS_KEY, "origin_seq")
        .agg(F.max("content").alias("this"))
    )
    history = OrderedGroups.of(versions, BUSINESS_KEY, ["origin_seq"]).scan(
        n_earlier=position(),
        previous=last_before(F.col("this")),
        to_seq=first_after(F.col("origin_seq")),
    )
    change_kind = (
        F.when(F.col("this.deleted"), "delete")
        .when(F.col("previous").isNull() | F.col("previous.deleted"), "insert")
        .when(F.col("this.digest").eqNullSafe(F.col("previous.digest")), "unchanged")
        .otherwise("update")
    )
    return history.select(
        *BUSINESS_KEY,
        (F.col("n_earlier") + 1).alias("version_no"),
        "this.record_id",
        F.col("origin_seq").alias("from_seq"),
        "to_seq",
        change_kind.alias("change_kind"),
    )


def _unpacked(version: Column) -> list[Column]:
    return [
        version[name].alias(name)
        for name in ("record_id", "origin_seq", "payload", "deleted")
    ]
