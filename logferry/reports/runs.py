"""Run log reports: open runs, failure streaks, error patterns and station sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.codes import RunStatus
from logferry.frames import total, union_all
from logferry.functions.ids import GUID_PATTERN, is_set
from logferry.functions.times import hour_start, interval_to_seconds, interval_lit
from logferry.operators.audit import (
    get_latest_open_runs,
    get_sync_interfaces,
    get_sync_runs,
)
from logferry.operators.ordered import OrderedGroups, last_before, sum_before
from logferry.operators.selection import with_company_id
from logferry.reports.deliveries import get_import_audit_rows
from logferry.sources.tables import Tables

# (regex, placeholder) pairs that mask the variable parts of an error message, applied in order.
_MESSAGE_MASKS = ((GUID_PATTERN, "<id>"), ("[0-9]+", "#"), ("[ \t]+", " "))


def find_open_runs(tables: Tables) -> DataFrame:
    """Return each company's latest open synchronization run, if any, and its abandoned run count."""
    interfaces = tables.interfaces
    company_sources = [
        tables.branches.select("company_id"),
        interfaces.select("company_id"),
        get_sync_interfaces(interfaces, tables.catalog),
    ]
    companies = (
        union_all(company_sources)
        .dropna(subset="company_id")
        .groupBy("company_id")
        .agg(F.count("interface_id").alias("n_interfaces"))
    )
    latest_runs = get_latest_open_runs(tables.run_log, interfaces, tables.catalog)
    n_abandoned = F.coalesce(F.col("n_open") - 1, F.lit(0))
    return companies.join(latest_runs, "company_id", "left").select(
        "company_id",
        "n_interfaces",
        "run_id",
        "opened_at",
        n_abandoned.alias("n_abandoned"),
    )


def find_failure_streaks(tables: Tables, min_failures: int = 2) -> DataFrame:
    """Find streaks of consecutive failed synchronization runs per branch, with recovery times."""
    catalog = tables.catalog
    is_finished = catalog.matches(
        "run_status_id", RunStatus.FAILED, RunStatus.SUCCESS, RunStatus.NO_DATA
    )
    runs = tables.run_log.dropna(subset=["branch_id", "created_at"]).filter(is_finished)
    is_failed = catalog.matches("run_status_id", RunStatus.FAILED)
    # Gaps and islands: `spell` groups consecutive failures with the next run that did not fail.
    with_streak_id = OrderedGroups.of(
        get_sync_runs(runs, tables.interfaces, catalog),
        ["branch_id"],
        ["created_at", "run_id"],
    ).scan(spell=sum_before(~is_failed))
    failure = F.when(is_failed, F.struct("created_at", "run_id", "error_message"))
    return (
        with_streak_id.groupBy("branch_id", "spell")
        .agg(
            F.min(failure)["run_id"].alias("first_run_id"),
            F.count_if(is_failed).alias("n_failures"),
            F.min(failure)["created_at"].alias("started_at"),
            F.max(failure)["created_at"].alias("last_failed_at"),
            F.max(F.when(~is_failed, F.col("created_at"))).alias("recovered_at"),
            F.max(failure)["error_message"].alias("last_error"),
        )
        .filter(F.col("n_failures") >= min_failures)
        .drop("spell")
    )


def normalize_error_message(message: Column) -> Column:
    """Return a message's first line with GUIDs and numbers masked and whitespace collapsed."""
    normalized = F.regexp_extract(message, r"\A[^\r\n]*", 0)
    for regex, placeholder in _MESSAGE_MASKS:
        normalized = F.regexp_replace(normalized, regex, placeholder)
    return F.trim(normalized)


def count_error_patterns(tables: Tables) -> DataFrame:
    """Count run and record error messages by source table and normalized pattern."""
    messages = union_all(
        tables.read(source)
        .dropna(subset="error_message")
        .select(F.lit(source).alias("source"), "run_id", "created_at", "error_message")
        for source in ("run_log", "record_audit")
    )
    return messages.groupBy(
        "source", normalize_error_message(F.col("error_message")).alias("pattern")
    ).agg(
        F.count("*").alias("n_messages"),
        F.count_distinct("run_id").alias("n_runs"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def sessionize_station_contacts(tables: Tables, gap_minutes: float = 30) -> DataFrame:
    """Group each offline station's runs into sessions, with the idle time before each session."""
    imports_per_run = (
        get_import_audit_rows(tables)
        .groupBy("run_id")
        .agg(F.count("*").alias("n_records"))
    )
    runs = tables.run_log.dropna(subset="created_at").filter(is_set("station_id"))
    created_at = F.col("created_at")
    idle_time = created_at - F.col("previous_at")
    session_start = F.when(
        idle_time.isNull() | (idle_time > interval_lit(minutes=gap_minutes)), created_at
    )
    sessionized = (
        OrderedGroups.of(runs, ["station_id"], ["created_at", "run_id"])
        .with_scanned(previous_at=last_before(created_at))
        .scan(earlier_start=last_before(session_start))
    )
    return (
        sessionized.join(imports_per_run, "run_id", "left")
        .groupBy(
            "station_id", F.coalesce(session_start, "earlier_start").alias("started_at")
        )
        .agg(
            F.max(created_at).alias("ended_at"),
            F.count("*").alias("n_runs"),
            F.count_if(tables.catalog.matches("run_status_id", RunStatus.FAILED)).alias(
                "n_failed"
            ),
            total("n_records").alias("n_records"),
            interval_to_seconds(
                F.max(F.when(session_start.isNotNull(), idle_time))
            ).alias("silent_seconds"),
        )
    )


def compute_hourly_health(tables: Tables) -> DataFrame:
    """Count synchronization runs and outcomes per company and hour. Supports a streaming run log."""
    catalog = tables.catalog
    runs = get_sync_runs(
        tables.run_log.dropna(subset="created_at"), tables.interfaces, catalog
    )
    n_failed, n_success = (
        F.count_if(catalog.matches("run_status_id", status))
        for status in (RunStatus.FAILED, RunStatus.SUCCESS)
    )
    return (
        with_company_id(runs, tables.branches, salt_by="run_id")
        .groupBy("company_id", hour_start(F.col("created_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("n_runs"),
            n_failed.alias("n_failed"),
            n_success.alias("n_success"),
            F.try_divide(n_failed, n_failed + n_success).alias("failure_rate"),
        )
    )
