"""Replication from several independent senders to one receiver, sharing only a landing zone.

Each party has its own tables, store and step numbers, and can be stopped and rerun independently.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logferry.codes import Status
from logferry.operators.joins import join_derived
from logferry.operators.selection import DEFAULT_BATCH_SIZE, Quota
from logferry.operators.wire import DELIVERY_KEY, with_body_hash
from logferry.plans.export import run_export
from logferry.plans.handshake import answer_questions, apply_answers, ask_questions
from logferry.plans.ingest import run_import
from logferry.plans.transfer import deliver_batches, landed
from logferry.sources.store import Step, Store
from logferry.sources.tables import Tables

_REPLY_SCHEMA = "batch_id bigint, body string, sender string"


def send_backlog(
    tables: Tables,
    step: Step,
    landing: Store,
    sender: str,
    now: datetime,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Deliver a sender's ready records, then ask about all unconfirmed ones in the next step.

    Each sender's batch ids start at 0. Returns the claimed records.
    """
    quota = Quota(batch_size, drain=True)
    claimed = run_export(tables, step, quota, now, write_log=False)
    deliver_batches(step, landing, now, after=-1, sender=sender)
    ask_questions(tables, step.next, quota)
    deliver_batches(step.next, landing, now, after=-1, sender=sender)
    return claimed


def process_sender_requests(
    tables: Tables,
    step: Step,
    landing: Store,
    now: datetime,
    missing_status: Status = Status.TO_PROCESS,
) -> DataFrame:
    """Import landed batches at the receiver, then answer all open questions in the next step.

    Writes `replies` to the landing zone, partitioned by sender. Returns the new records.
    """
    # Snapshot the questions first so that none is answered if its delivery missed this import.
    questions = step.write(
        "open_questions",
        _filter_unanswered_questions(step, landed(landing, "ack_batches")),
    )
    imported = run_import(tables, step, landed(landing, "change_batches"), now)
    answer_questions(tables, step.next, questions, missing_status)
    question_senders = questions.select(*DELIVERY_KEY, "sender").distinct()
    answers = join_derived(
        step.next.read("answer_bodies"), question_senders, DELIVERY_KEY
    )
    replies = answers.select(StructType.fromDDL(_REPLY_SCHEMA).names)
    landing.step(step.next.number).write("replies", replies, ["sender"])
    return imported


def collect_replies(
    tables: Tables, step: Step, landing: Store, sender: str
) -> DataFrame:
    """Apply the answers to one sender's questions; see `apply_answers`."""
    schema = StructType.fromDDL(_REPLY_SCHEMA)
    replies = landing.appended("replies", schema)
    if replies is None:
        replies = tables.spark.createDataFrame([], schema)
    return apply_answers(tables, step, replies.filter(F.col("sender") == sender))


def _filter_unanswered_questions(step: Step, questions: DataFrame) -> DataFrame:
    hashed = with_body_hash(questions)
    seen = step.past.appended("received_questions")
    return (
        hashed if seen is None else hashed.join(seen, list(DELIVERY_KEY), "left_anti")
    )
