"""Acknowledgement handshake: reconcile the status of unacknowledged records with the receiver.

The sender requests each record's status (a question) and applies the receiver's response (an answer).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.codes import Status
from logferry.frames import first_per_key, union_all
from logferry.operators.joins import join_lookup, prefilter_by_keys
from logferry.operators.selection import (
    AGE_ORDER,
    BATCH_KEY,
    Quota,
    filter_by_status,
    with_delivery_position,
    select_oldest_records,
)
from logferry.operators.wire import ACCEPTED, DELIVERY_KEY, encode_batches
from logferry.schema import ACK_FIELDS
from logferry.sources.catalog import Catalog

QUESTION, ANSWER = "question", "answer"


def filter_by_kind(ack_batches: DataFrame, kind: str) -> DataFrame:
    return ack_batches.filter(F.col("kind") == kind)


def batch_oldest_unacked(
    log: DataFrame, branches: DataFrame, catalog: Catalog, quota: Quota
) -> DataFrame:
    """Batch each company's oldest unacknowledged records as questions, in delivery order."""
    unacked = filter_by_status(log, catalog, Status.CLAIMED).select(
        "branch_id", *AGE_ORDER
    )
    questions = with_delivery_position(select_oldest_records(unacked, branches, quota))
    status = catalog.id_of(Status.TO_PROCESS).alias("status_id")
    return questions.select(*BATCH_KEY, "batch_size", "pos", "record_id", status)


def join_receiver_status(
    records: DataFrame, inbox: DataFrame, salt_by: str | None = None
) -> DataFrame:
    """Look up each record in the inbox, adding an `at_receiver` flag and `receiver_status_id`.

    A `record_id` may repeat any number of times in `records`; see `join_lookup` for `salt_by`.
    """
    receiver_statuses = prefilter_by_keys(inbox, records).select(
        "record_id",
        F.col("status_id").alias("receiver_status_id"),
        F.lit(True).alias("at_receiver"),
    )
    return join_lookup(records, receiver_statuses, "record_id", "left", salt_by).fillna(
        {"at_receiver": False}
    )


def answer(catalog: Catalog, missing: Status) -> Column:
    """Return the status id the receiver responds with, given the `join_receiver_status` columns."""
    is_pending = catalog.matches("receiver_status_id", Status.TO_PROCESS)
    return (
        F.when(~F.col("at_receiver"), catalog.id_of(missing))
        .when(is_pending, catalog.id_of(Status.SENT))
        .otherwise(F.col("receiver_status_id"))
    )


def reconcile_status(
    questions: DataFrame,
    inbox: DataFrame,
    catalog: Catalog,
    missing: Status = Status.TO_PROCESS,
) -> DataFrame:
    """Replace each question's `status_id` with the receiver's answer, and add `at_receiver`.

    `missing` is the status returned for a record that never arrived. With the protocol's default,
    such a record is stuck at the sender; `Status.READY` causes it to be resent.
    """
    with_row_hash = questions.withColumn("_question", F.xxhash64(*questions.columns))
    joined = join_receiver_status(with_row_hash, inbox, salt_by="_question").drop(
        "_question"
    )
    return joined.withColumn("status_id", answer(catalog, missing)).drop(
        "receiver_status_id"
    )


def encode_answers(validated_questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Encode one answer body per accepted question batch; an empty batch gets an empty array."""
    accepted = validated_questions.filter(F.col("verdict") == ACCEPTED).select(
        *DELIVERY_KEY
    )
    manifest = ["pos", "record_id", "status_id"]
    return encode_batches(
        union_all([answers, accepted]), DELIVERY_KEY, ACK_FIELDS, manifest
    )


def get_latest_answers(answers: DataFrame, log: DataFrame) -> DataFrame:
    """Return the latest answer for each log record, with the `old_status_id` that it replaces."""
    latest = first_per_key(answers, ["record_id"], [F.desc("batch_id"), F.desc("pos")])
    old_statuses = log.select("record_id", F.col("status_id").alias("old_status_id"))
    return latest.select("record_id", "batch_id", "status_id").join(
        old_statuses, "record_id"
    )


def drop_stale_answers(answers: DataFrame, applied: DataFrame) -> DataFrame:
    """Drop answers for records that already had one applied from the same or a later batch."""
    applied_batch_ids = applied.select(
        "record_id", F.col("batch_id").alias("applied_batch_id")
    )
    return (
        answers.join(applied_batch_ids, "record_id", "left")
        .filter("applied_batch_id IS NULL OR applied_batch_id < batch_id")
        .drop("applied_batch_id")
    )


def is_status_change() -> Column:
    """Return whether the latest answer's `status_id` differs from `old_status_id` (null-safe)."""
    return ~F.col("status_id").eqNullSafe(F.col("old_status_id"))
