"""Reports on backlog, consistency, deliveries, runs and change traffic."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from logferry.operators.links import link_states
from logferry.operators.versions import build_version_history
from logferry.plans import verification
from logferry.plans.links import load_telemetry
from logferry.queries.common import AS_OF, FIRST_DAY, LAST_DAY, init_job
from logferry.reports import backlog, changes, consistency, deliveries, runs
from logferry.sources.tables import Source, Tables


def duplicate_row_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find business rows with multiple unsent versions."""
    return backlog.find_duplicate_pending_versions(Tables.of(spark, source))


def compaction_savings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the compaction savings for each company's backlog at four batch sizes."""
    return backlog.compaction_savings(Tables.of(spark, source))


def backlog_aging(
    spark: SparkSession, source: Source, now: datetime = AS_OF
) -> DataFrame:
    """Compute the size and age of each company's backlog."""
    return backlog.compute_backlog_aging(Tables.of(spark, source), now)


def backlog_drain_time(
    spark: SparkSession, source: Source, now: datetime = AS_OF
) -> DataFrame:
    """Estimate each backlog's drain time at its link's batch size, and flag blocked backlogs."""
    tables = Tables.of(spark, source)
    return backlog.estimate_drain_times(
        tables, link_states(load_telemetry(tables)), now
    )


def backlog_history_daily(
    spark: SparkSession,
    source: Source,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count each company's undelivered changes at the end of each day."""
    return backlog.compute_daily_history(Tables.of(spark, source), first_day, last_day)


def confirmed_watermarks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each company's settled sequence number watermark and the record blocking it."""
    return backlog.compute_watermarks(Tables.of(spark, source))


def status_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sender records by company and status, with labels, subtotals and a grand total."""
    return backlog.status_rollup(Tables.of(spark, source))


def reconcile_sender_receiver(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Write and return the records that are lost, unknown to the sender, or differ in content."""
    tables, step = init_job(spark, source, out)
    return step.write("reconciliation", consistency.compare_records(tables))


def replica_checksums(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Check that sender and receiver have the same latest row versions, per company and table."""
    return verification.check_replicas(*init_job(spark, source, out))


def approx_missing_records(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Find shipped records missing from the receiver, using a compact summary of its IDs."""
    tables, step = init_job(spark, source, out)
    return verification.find_undelivered_records(
        tables, verification.summarize_inbox(tables, step)
    )


def receiver_sequence_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in received sequence numbers, separating superseded from undelivered changes."""
    return consistency.find_sequence_gaps(Tables.of(spark, source))


def stale_version_arrivals(spark: SparkSession, source: Source) -> DataFrame:
    """Find row versions that arrived out of order, after a newer version."""
    return consistency.find_out_of_order_arrivals(Tables.of(spark, source))


def conflicting_replays(spark: SparkSession, source: Source) -> DataFrame:
    """Find records that were redelivered with different content."""
    return consistency.conflicting_replays(Tables.of(spark, source))


def answer_regressions(spark: SparkSession, source: Source) -> DataFrame:
    """Find pending answers that would overwrite a final status with an earlier or missing one."""
    return consistency.find_answer_regressions(Tables.of(spark, source))


def integrity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report null, nil and dangling IDs in every foreign key column."""
    return consistency.check_referential_integrity(Tables.of(spark, source))


def row_version_history(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Write and return each business row's version history for as-of lookups by sequence number."""
    tables, step = init_job(spark, source, out)
    return step.write(
        "row_history", build_version_history(tables.inbox, tables.branches)
    )


def record_delivery_trace(spark: SparkSession, source: Source) -> DataFrame:
    """Build the delivery trace of each audited record."""
    return deliveries.build_delivery_traces(Tables.of(spark, source))


def delivery_latency_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact replication lag percentiles per company and day."""
    return deliveries.compute_daily_latency(Tables.of(spark, source))


def approx_delivery_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate all-time replication lag percentiles per company."""
    return deliveries.estimate_latency_percentiles(Tables.of(spark, source))


def redelivery_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rate at which each branch resends records the receiver already has."""
    return deliveries.compute_redelivery_rates(Tables.of(spark, source))


def audit_trail_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find records whose state is inconsistent with their audit trail."""
    return deliveries.find_audit_gaps(Tables.of(spark, source))


def sample_delivery_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Return a reproducible random sample of each company's received records for manual review."""
    return deliveries.sample_received_records(Tables.of(spark, source))


def latest_open_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each company's latest open sync run. Without one, its exports are not audited."""
    return runs.find_open_runs(Tables.of(spark, source))


def run_failure_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find streaks of consecutive failed runs per branch."""
    return runs.find_failure_streaks(Tables.of(spark, source))


def error_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Count run and record error messages by pattern."""
    return runs.count_error_patterns(Tables.of(spark, source))


def station_contact_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each offline station's contact sessions and the volume it delivered."""
    return runs.sessionize_station_contacts(Tables.of(spark, source))


def change_volume_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily change volume per company and business table."""
    return changes.compute_daily_volume(Tables.of(spark, source))


def late_change_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the lateness of changes that enter the log after newer ones."""
    return changes.compute_lateness_profile(Tables.of(spark, source))


def cross_branch_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find business rows changed by two branches within an hour, which risks a lost update."""
    return changes.cross_branch_conflicts(Tables.of(spark, source))


def branch_exchange_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups of branches that share changes and must be restored together."""
    return changes.find_exchange_groups(Tables.of(spark, source))


def approx_changed_rows(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Estimate distinct rows changed per table, daily and weekly, from stored daily sketches."""
    tables, step = init_job(spark, source, out)
    sketches = step.write(
        "daily_row_sketches", changes.build_daily_row_sketches(tables)
    )
    return changes.estimate_changed_rows(sketches)


def approx_hot_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Find the business rows that account for a large share of each table's changes."""
    return changes.find_hot_rows(Tables.of(spark, source))
