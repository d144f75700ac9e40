"""Transfer message bodies between a sender and a receiver that run with separate stores."""

from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.frames import union_all
from logferry.functions.times import timestamp_lit
from logferry.operators.handshake import ANSWER, QUESTION
from logferry.operators.joins import join_derived
from logferry.operators.ordered import OrderedGroups, position
from logferry.operators.selection import BATCH_KEY
from logferry.schema import TABLE_SCHEMAS, schema_of
from logferry.sources.store import Step, Store


def deliver_batches(
    source_step: Step,
    landing: Store,
    now: datetime,
    after: int = 0,
    sender: str | None = None,
) -> None:
    """Write a step's message bodies to `change_batches` and `ack_batches` in the landing zone.

    Each `sender` writes to its own partition, so any number can deliver concurrently. The name
    defaults to the root of the sender's store. Deliveries and questions each get sequential ids,
    ordered by company and batch, starting above both the sender's earlier ids and `after`. An
    answer keeps the id of its question.
    """
    if not any(
        source_step.wrote(f"{kind}_bodies") for kind in ("change", QUESTION, ANSWER)
    ):
        raise ValueError(
            f"Step {source_step.number} of {source_step.store.root} has written no bodies"
        )
    step = landing.step(source_step.number)
    partition = f"sender={quote(sender or source_step.store.root, safe='')}"

    def read_with_batch_ids(source_table: str, table: str) -> DataFrame:
        bodies = source_step.read(source_table)
        last_id = after
        # Ids increase monotonically, so the latest non-empty step has the maximum.
        for step_number in reversed(step.past.steps(f"{table}/{partition}")):
            max_id = (
                landing.step(step_number)
                .read(f"{table}/{partition}")
                .agg(F.max("batch_id"))
                .first()[0]
            )
            if max_id is not None:
                last_id = max(after, max_id)
                break
        batches = bodies.select(*BATCH_KEY, F.lit(0).alias("series"))
        positions = OrderedGroups.of(batches, ["series"], BATCH_KEY).scan(
            turn=position()
        )
        batch_id = F.col("turn") + (last_id + 1)
        return join_derived(
            bodies, positions.select(*BATCH_KEY, batch_id.alias("batch_id")), BATCH_KEY
        )

    def to_landing_rows(
        table: str, bodies: DataFrame, kind: str | None = None
    ) -> DataFrame:
        with_metadata = bodies.withColumns(
            {"received_at": timestamp_lit(now), "kind": F.lit(kind)}
        )
        return with_metadata.select(schema_of(table).names)

    if source_step.wrote("change_bodies"):
        deliveries = read_with_batch_ids("change_bodies", "change_batches")
        step.write(
            f"change_batches/{partition}", to_landing_rows("change_batches", deliveries)
        )

    messages = []
    if source_step.wrote("question_bodies"):
        questions = read_with_batch_ids("question_bodies", "ack_batches")
        messages.append(to_landing_rows("ack_batches", questions, QUESTION))
    if source_step.wrote("answer_bodies"):
        messages.append(
            to_landing_rows("ack_batches", source_step.read("answer_bodies"), ANSWER)
        )
    if messages:
        step.write(f"ack_batches/{partition}", union_all(messages))


def landed(landing: Store, table: str) -> DataFrame:
    """Read all rows delivered to a landing table, including the `sender` partition column."""
    schema = f"{TABLE_SCHEMAS[table]}, sender string"
    return (
        landing.spark.read.schema(schema)
        .parquet(f"{landing.root}/{table}")
        .drop("step")
    )
