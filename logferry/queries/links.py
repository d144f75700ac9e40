"""Queries for the batch size controller and the link telemetry reports."""

from pyspark.sql import DataFrame, SparkSession

from logferry.operators.links import (
    STATE_COLUMNS,
    compute_batch_size_history,
    compute_speed_history,
)
from logferry.plans.links import load_telemetry, run_backtest, update_link_states
from logferry.policy import DEPLOYED_POLICY, Policy
from logferry.queries.common import init_job
from logferry.reports import links
from logferry.sources.tables import Source, Tables


def link_controller_state(
    spark: SparkSession,
    source: Source,
    out: str | None = None,
    policy: Policy = DEPLOYED_POLICY,
) -> DataFrame:
    """Write and return each link's smoothed metrics and next batch size."""
    tables, step = init_job(spark, source, out)
    return update_link_states(step, load_telemetry(tables), policy).select(
        "link_id", *STATE_COLUMNS
    )


def link_speed_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each probe's throughput with the resulting smoothed speed and gate state."""
    return compute_speed_history(Tables.of(spark, source).link_probes)


def batch_size_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each controller decision with the metrics it was based on."""
    return compute_batch_size_history(Tables.of(spark, source).link_transmissions)


def policy_backtest(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Replay each link's telemetry under every candidate policy and return the final states."""
    return run_backtest(*init_job(spark, source, out))


def link_outages(spark: SparkSession, source: Source) -> DataFrame:
    """Return each link's outages (gate closed) with the number of changes made during each."""
    return links.count_changes_during_outages(Tables.of(spark, source))


def link_availability_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fraction of each day that each link was available for sending."""
    return links.compute_daily_availability(Tables.of(spark, source))


def transmissions_with_speed(spark: SparkSession, source: Source) -> DataFrame:
    """Join each transmission to the most recent speed measured on its link."""
    return links.join_transmissions_to_probes(Tables.of(spark, source))


def link_speed_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Return probes where a link was up but much slower than its recent baseline."""
    return links.find_speed_anomalies(Tables.of(spark, source))
