"""The end-to-end service: scheduled export and handshake, with batch sizes adapted to telemetry."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logferry.codes import Status
from logferry.frames import union_all
from logferry.operators import links
from logferry.operators.selection import BATCH_KEY, Quota
from logferry.plans import state
from logferry.plans.export import run_export
from logferry.plans.handshake import run_handshake
from logferry.plans.links import update_link_states
from logferry.plans.round_trip import STEPS_PER_ROUND, import_exported_batches
from logferry.policy import DEPLOYED_POLICY, Policy
from logferry.sources.store import Step, Store
from logferry.sources.tables import Tables
from logferry.streaming.runner import start_step_stream


def start_service(
    probes: DataFrame,
    transmissions: DataFrame,
    store: Store,
    tables: Tables,
    policy: Policy = DEPLOYED_POLICY,
    missing: Status = Status.TO_PROCESS,
    every: str | None = None,
    export_ticks: int = 1,
    handshake_ticks: int = 1,
    catch_up: bool = False,
) -> StreamingQuery:
    """Start a query that ingests any new telemetry and runs the jobs due on each trigger (tick).

    The query triggers at the interval `every`, or once if unset. Export and import run every
    `export_ticks` ticks, and the handshake every `handshake_ticks`. With `catch_up`, a single tick
    does the work of all subsequent ticks, assuming the link states don't change.

    Each cycle writes only its changes: use `load_current_log` and `load_current_inbox` to read the
    sender and receiver state. The `cycles` table summarizes activity per company and `batch_no`. In
    production, start the service with `every="1 minute"` under `keep_running`, which resumes a
    failed cycle from the point of failure.
    """
    if min(export_ticks, handshake_ticks) < 1:
        raise ValueError("An interval must be at least one tick")

    def run_cycle(batch_df: DataFrame, tick_step: Step) -> None:
        step = store.step(tick_step.number * STEPS_PER_ROUND)
        current_tables = state.with_current_catalog(tables, step.past)
        states_df = update_link_states(
            step, batch_df.filter(F.isnull("tick")).drop("tick"), policy
        )
        quota = replace(links.build_adaptive_quota(states_df, policy), drain=catch_up)
        stage_dfs = [quota.limits.withColumn("batch_no", F.lit(0).cast("bigint"))]
        if catch_up or tick_step.number % export_ticks == 0:
            stage_dfs.append(_export_and_import(current_tables, step, quota))
        if catch_up or tick_step.number % handshake_ticks == 0:
            answered_df = run_handshake(
                current_tables, step.next.next, quota, missing, write_log=False
            )
            stage_dfs.append(
                answered_df.select(*BATCH_KEY, "batch_size", "at_receiver")
            )
        tick_step.write("cycles", _summarize_activity(union_all(stage_dfs)))

    rate_reader = probes.sparkSession.readStream.format("rate-micro-batch").option(
        "rowsPerBatch", 1
    )
    ticks_df = (
        rate_reader.option("numPartitions", 1)
        .load()
        .select(F.col("value").alias("tick"))
    )
    events_df = union_all([links.union_telemetry(probes, transmissions), ticks_df])
    return start_step_stream(events_df, store, run_cycle, every)


def _export_and_import(tables: Tables, step: Step, quota: Quota) -> DataFrame:
    """Run export and import, and return the claimed records with an `imported` flag."""
    now = datetime.now()
    claimed_df = run_export(tables, step, quota, now, write_log=False)
    imported_df = import_exported_batches(tables, step, now).select(
        "record_id", F.lit(True).alias("imported")
    )
    outcomes_df = claimed_df.join(imported_df, "record_id", "left")
    return outcomes_df.select(*BATCH_KEY, "batch_size", "superseded", "imported")


def _summarize_activity(records_df: DataFrame) -> DataFrame:
    """Return each batch's size limit and record counts by stage, with at least one row per link."""
    missing_columns = {"superseded", "imported", "at_receiver"} - set(
        records_df.columns
    )
    padded_df = records_df.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("boolean"))
    )
    return padded_df.groupBy(*BATCH_KEY).agg(
        F.max("batch_size").alias("batch_size"),
        F.count("superseded").alias("n_claimed"),
        F.count_if(~F.col("superseded")).alias("n_shipped"),
        F.count("imported").alias("n_imported"),
        F.count_if("at_receiver").alias("n_confirmed"),
        F.count_if(~F.col("at_receiver")).alias("n_missing"),
    )
