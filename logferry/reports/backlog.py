"""Reports on the sender backlog: size, age and estimated drain time.

Reports that only need totals pre-aggregate the change log by branch before joining it to the
branches table, so only the aggregates are shuffled and a hot branch does not cause skew.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logferry.codes import CATALOG_KINDS, SETTLED_STATUSES, Status
from logferry.frames import total
from logferry.functions.controller import UNSET
from logferry.functions.records import payload_bytes
from logferry.functions.times import timestamp_lit, interval_lit
from logferry.operators.export import find_duplicate_keys, flag_superseded
from logferry.operators.joins import join_aggregate
from logferry.operators.selection import filter_by_status, rank_by_age, with_company_id
from logferry.reports.deliveries import get_first_arrivals
from logferry.sources.catalog import get_first_label
from logferry.sources.scratch import materialize
from logferry.sources.tables import Tables


def find_duplicate_pending_versions(tables: Tables) -> DataFrame:
    """Find business rows with multiple unsent versions and count the superseded ones."""
    ready = filter_by_status(tables.change_log, tables.catalog, Status.READY)
    return find_duplicate_keys(
        with_company_id(ready, tables.branches), within=["company_id"]
    )


def compaction_savings(
    tables: Tables, batch_sizes: Sequence[int] = (5, 20, 150, 200)
) -> DataFrame:
    """Count backlog records and bytes before and after compaction, per company and batch size.

    The backlog is ranked once, without its payloads, and then split into batches of each size.
    """
    ready = filter_by_status(tables.change_log, tables.catalog, Status.READY)
    backlog = with_company_id(
        ready.withColumn("n_bytes", payload_bytes()), tables.branches
    )
    batches = (
        rank_by_age(backlog)
        .withColumn("batch_size", F.explode(F.lit(list(batch_sizes))))
        .withColumn("batch_no", F.expr("age_rank div batch_size"))
    )
    is_shipped = ~F.col("superseded")
    return (
        flag_superseded(batches, ["company_id", "batch_size", "batch_no"])
        .groupBy("company_id", "batch_size")
        .agg(
            (F.max("batch_no") + 1).alias("n_batches"),
            F.count("*").alias("n_claimed"),
            F.count_if(is_shipped).alias("n_shipped"),
            total("n_bytes").alias("bytes_claimed"),
            total(F.when(is_shipped, F.col("n_bytes"))).alias("bytes_shipped"),
        )
    )


def compute_backlog_aging(tables: Tables, now: datetime) -> DataFrame:
    """Compute the volume and age of each company's unsent and unconfirmed records."""
    statuses = (Status.READY, Status.CLAIMED, Status.TO_PROCESS)
    is_ready, is_unconfirmed, is_stranded = (
        tables.catalog.matches("status_id", s) for s in statuses
    )
    created_at = F.col("created_at")

    def is_older_than(days: int) -> Column:
        return created_at < timestamp_lit(now - timedelta(days=days))

    # Each metric maps to (per-branch aggregate, function that rolls it up per company).
    metrics = {
        "n_ready": (F.count_if(is_ready), total),
        "ready_bytes": (F.sum(F.when(is_ready, payload_bytes())), total),
        "oldest_ready": (F.min(F.when(is_ready, created_at)), F.min),
        "n_over_day": (F.count_if(is_ready & is_older_than(1)), total),
        "n_over_week": (F.count_if(is_ready & is_older_than(7)), total),
        "n_undated": (F.count_if(is_ready & created_at.isNull()), total),
        "n_unconfirmed": (F.count_if(is_unconfirmed), total),
        "oldest_unconfirmed": (F.min(F.when(is_unconfirmed, created_at)), F.min),
        "n_stranded": (F.count_if(is_stranded), total),
    }
    per_branch = (
        filter_by_status(tables.change_log, tables.catalog, *statuses)
        .groupBy("branch_id")
        .agg(*(branch_agg.alias(name) for name, (branch_agg, _) in metrics.items()))
    )
    return (
        tables.branches.dropna(subset="company_id")
        .join(per_branch, "branch_id", "left")
        .groupBy("company_id")
        .agg(*(combine(name).alias(name) for name, (_, combine) in metrics.items()))
    )


def estimate_drain_times(
    tables: Tables, link_states: DataFrame, now: datetime
) -> DataFrame:
    """Estimate each backlog's drain time, at one export per minute of its link's batch size."""
    ready = filter_by_status(tables.change_log, tables.catalog, Status.READY)
    backlogs = (
        with_company_id(
            ready.groupBy("branch_id").count(), tables.branches, salt_by=None
        )
        .groupBy("company_id")
        .agg(F.sum("count").alias("n_ready"))
    )
    size = F.coalesce("effective_size", F.lit(0))
    is_unprobed = F.coalesce("ema_mbps", F.lit(UNSET)) == UNSET
    n_cycles = F.when(
        size > 0, F.expr("(n_ready + effective_size - 1) div effective_size")
    )
    return backlogs.join(
        link_states, F.col("company_id") == F.col("link_id"), "left"
    ).select(
        "company_id",
        "n_ready",
        size.alias("batch_size"),
        F.when(is_unprobed, "unknown")
        .when(size == 0, "down")
        .otherwise("up")
        .alias("link_state"),
        n_cycles.alias("n_cycles"),
        (timestamp_lit(now) + interval_lit(minutes=1) * n_cycles).alias("drained_at"),
    )


def compute_daily_history(tables: Tables, first_day: date, last_day: date) -> DataFrame:
    """Count each company's created, delivered and outstanding changes for each day in a range.

    Each record is unpivoted into up to three dated events. Unlike joining each record to every day
    it was outstanding, summing the events costs the same however long records stay undelivered.
    """
    records = tables.change_log.dropna(subset="created_at").join(
        get_first_arrivals(tables), "record_id", "left"
    )
    created = F.col("created_at").cast("date")
    delivered = F.col("arrived_at").cast("date")
    is_superseded = delivered.isNull() & tables.catalog.matches(
        "status_id", Status.PROCESSED
    )
    # Clock skew can date a delivery before its creation, so clamp to the creation date.
    cleared = F.when(delivered.isNotNull(), F.greatest(created, delivered))
    event_dates = records.filter(~is_superseded).withColumns(
        {"created": created, "delivered": delivered, "cleared": cleared}
    )
    event_types = ["created", "delivered", "cleared"]
    per_branch = (
        event_dates.unpivot("branch_id", event_types, "kind", "day")
        .dropna(subset="day")
        .groupBy("branch_id", "day")
        .agg(
            *(F.count_if(F.col("kind") == event).alias(event) for event in event_types)
        )
    )

    # Clamp events outside the date range to the day before or after it.
    day_before = F.lit(first_day - timedelta(days=1))
    day_after = F.lit(last_day + timedelta(days=1))
    per_company = (
        with_company_id(per_branch, tables.branches, salt_by=None)
        .groupBy(
            "company_id", F.least(F.greatest("day", day_before), day_after).alias("day")
        )
        .agg(
            F.struct(*(F.sum(event).alias(event) for event in event_types)).alias(
                "moved"
            )
        )
        .groupBy("company_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "moved"))).alias("by_day")
        )
    )
    date_spine = per_company.withColumn(
        "day", F.explode(F.sequence(day_before, F.lit(last_day)))
    )
    n_created, n_delivered, n_cleared = (
        F.coalesce(F.col("by_day")[F.col("day")][event], F.lit(0))
        for event in event_types
    )
    cumulative_window = Window.partitionBy("company_id").orderBy("day")
    return date_spine.select(
        "company_id",
        "day",
        n_created.alias("n_created"),
        n_delivered.alias("n_delivered"),
        F.sum(n_created - n_cleared).over(cumulative_window).alias("n_outstanding"),
    ).filter(F.col("day") > day_before)


def compute_watermarks(tables: Tables) -> DataFrame:
    """Compute each company's watermark and find the unsettled record that blocks it.

    The watermark is the sequence number up to which all records are settled.
    """
    records = tables.change_log.dropna(subset="origin_seq")
    is_settled = tables.catalog.matches("status_id", *SETTLED_STATUSES)
    first_unsettled = (
        records.filter(~is_settled)
        .groupBy("branch_id")
        .agg(F.min(F.struct("origin_seq", "record_id")).alias("blocker"))
    )
    blockers = (
        with_company_id(first_unsettled, tables.branches, salt_by=None)
        .groupBy("company_id")
        .agg(F.min("blocker").alias("blocker"))
    )
    # Join the blockers to the branches table to avoid shuffling the change log by company.
    branches = join_aggregate(tables.branches, blockers, "company_id", "left").select(
        "branch_id",
        "company_id",
        F.col("blocker.record_id").alias("blocking_record_id"),
        F.col("blocker.origin_seq").alias("blocking_seq"),
    )
    is_covered = F.col("blocking_seq").isNull() | (
        F.col("origin_seq") < F.col("blocking_seq")
    )
    return (
        with_company_id(records, materialize(branches, "blockers"))
        .groupBy("company_id", "blocking_record_id", "blocking_seq")
        .agg(
            F.max(F.when(is_covered, F.col("origin_seq"))).alias("watermark"),
            F.count_if(is_covered).alias("n_covered"),
            F.count_if(is_settled & ~is_covered).alias("n_settled_beyond"),
        )
    )


def status_rollup(tables: Tables, lang: str = "en") -> DataFrame:
    """Count records and payload bytes by company and status, with subtotals and a grand total."""
    per_branch = tables.change_log.groupBy(
        "branch_id", tables.catalog.code_of("status_id").alias("status_code")
    ).agg(
        F.count("*").alias("n_records"), F.sum(payload_bytes()).alias("payload_bytes")
    )
    level = F.lit(["company_status", "company", "status", "all"])[
        F.grouping_id().cast("int")
    ]
    labels = tables.code_catalog.filter(F.col("kind") == CATALOG_KINDS[Status]).select(
        F.col("code").alias("status_code"), get_first_label(lang).alias("label")
    )
    return (
        per_branch.join(tables.branches, "branch_id", "left")
        .cube("company_id", "status_code")
        .agg(
            level.alias("level"),
            *(F.sum(n).alias(n) for n in ("n_records", "payload_bytes"))
        )
        .join(labels, "status_code", "left")
        .select(
            "level", "company_id", "status_code", "label", "n_records", "payload_bytes"
        )
    )
