"""Daily job that runs maintenance and a replication round against a single store."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from logferry.operators.handshake import ANSWER, filter_by_kind
from logferry.operators.selection import Quota
from logferry.plans import maintenance, state
from logferry.plans.handshake import apply_answers
from logferry.plans.ingest import run_import
from logferry.plans.round_trip import STEPS_PER_ROUND, RoundResult, run_round_trip
from logferry.sources.store import Step
from logferry.sources.tables import Tables

STEPS_PER_DAY = 5 + STEPS_PER_ROUND


def run_daily(
    tables: Tables,
    step: Step,
    now: datetime,
    retention: timedelta = maintenance.DEFAULT_RETENTION,
    quota: Quota = Quota(),
) -> tuple[DataFrame, RoundResult]:
    """Seed the catalog, ingest pending deliveries and answers, requeue, archive, then replicate.

    Each job runs as a separate step, just as it would if run manually. Returns the missing records
    found during requeueing and the result of the replication round.
    """
    steps = (step.store.step(step.number + offset) for offset in range(STEPS_PER_DAY))
    maintenance.seed_catalog(tables, next(steps))
    run_import(tables, next(steps), tables.change_batches, now)
    apply_answers(
        tables, next(steps), filter_by_kind(tables.ack_batches, ANSWER), write_log=False
    )
    requeue_step = next(steps)
    archive_step = next(steps)
    missing = maintenance.requeue_lost(tables, requeue_step)
    log = requeue_step.read("change_log")
    archive, live = maintenance.archive_settled_records(
        tables, archive_step, now, retention, log
    )
    post_archive_tables = state.with_post_archive_log(
        tables, archive_step, archive, live
    )
    return missing, run_round_trip(post_archive_tables, next(steps), quota, now)
