"""A full replication round: export, transfer, import and handshake."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from logferry.codes import Status
from logferry.operators.selection import Quota
from logferry.operators.wire import assign_batch_ids
from logferry.plans import state
from logferry.plans.export import run_export
from logferry.plans.handshake import exchange_handshake, run_handshake
from logferry.plans.ingest import run_import
from logferry.sources.store import Step
from logferry.sources.tables import Tables

STEPS_PER_ROUND = 3


@dataclass(frozen=True)
class RoundResult:
    """The output of each stage of a round, and the round's final step."""

    claim: DataFrame
    imported: DataFrame
    answered: DataFrame
    last_step: Step


def import_exported_batches(
    tables: Tables, export_step: Step, now: datetime
) -> DataFrame:
    """Assign ids to `change_bodies`, import them in the next step and return the new records."""
    last_id = state.get_last_delivery_id(tables, export_step)
    deliveries = assign_batch_ids(
        export_step.read("change_bodies"), ["batch_no"], last_id
    )
    return run_import(tables, export_step.next, deliveries, now)


def run_resend(
    tables: Tables, step: Step, quota: Quota, now: datetime
) -> tuple[DataFrame, DataFrame]:
    """Run a handshake that resets lost records to READY, then an export in the next step.

    Lost records are queued by age like any others. Returns the answers and the claimed records.
    """
    answers = run_handshake(tables, step, quota, Status.READY, write_log=False)
    return answers, run_export(tables, step.next, quota, now)


def run_round_trip(
    tables: Tables,
    step: Step,
    quota: Quota,
    now: datetime,
    missing_status: Status = Status.TO_PROCESS,
    write_log: bool = True,
    handshake_fn: Callable[..., DataFrame] = exchange_handshake,
) -> RoundResult:
    """Run export, import and handshake as consecutive steps, each on the previous step's state.

    Sender and receiver exchange only stored JSON bodies, which are validated on receipt. Passing
    `run_handshake` as `handshake_fn` yields the same statuses without the handshake bodies. With
    `write_log`, the last step also writes the final `change_log` in full.
    """
    handshake_step = step.next.next
    claimed = run_export(tables, step, quota, now, write_log=False)
    imported = import_exported_batches(tables, step, now)
    answered = handshake_fn(tables, handshake_step, quota, missing_status, write_log)
    return RoundResult(claimed, imported, answered, handshake_step)
