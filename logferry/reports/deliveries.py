"""Delivery reports based on the audit trail: traces, latency, redeliveries and audit gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.codes import RunStatus, Status
from logferry.frames import union_all
from logferry.functions.times import interval_to_seconds, interval_lit
from logferry.operators.joins import join_lookup
from logferry.operators.ordered import (
    SLICE_COLUMN,
    OrderedGroups,
    first_after,
    group_size,
    position,
)
from logferry.operators.selection import filter_by_status, with_company_id
from logferry.sources.catalog import Catalog
from logferry.sources.scratch import materialize
from logferry.sources.tables import Tables

# The statuses that mark an audit row as an export or an import.
EXPORTED = Status.READY
IMPORTED = Status.TO_PROCESS

PERCENTILES = (50, 95, 99)


def get_import_audit_rows(tables: Tables) -> DataFrame:
    return filter_by_status(tables.record_audit, tables.catalog, IMPORTED)


def get_first_arrivals(tables: Tables) -> DataFrame:
    """Return the earliest import time of each record as `arrived_at`."""
    return (
        get_import_audit_rows(tables)
        .groupBy("record_id")
        .agg(F.min("created_at").alias("arrived_at"))
    )


def build_delivery_traces(tables: Tables) -> DataFrame:
    """Summarize each record's audit history, with a `path` of status codes such as '1>5>5>8'.

    Aggregates per slice and then merges the partial results, to handle skew from records with an
    unbounded number of replays.
    """
    catalog = tables.catalog
    is_export, is_import = (
        catalog.matches("status_id", s) for s in (EXPORTED, IMPORTED)
    )
    status_code = F.coalesce(catalog.code_of("status_id").cast("string"), F.lit("?"))
    audit_order = F.struct("created_at", "audit_id")

    def concat_path(order_by: Column | str, segment: Column) -> Column:
        segments = F.sort_array(
            F.collect_list(F.struct(order_by, segment.alias("piece")))
        )
        return F.array_join(segments["piece"], ">").alias("path")

    def last_non_null(column: str, order_by: Column) -> Column:
        return F.max_by(column, F.when(F.col(column).isNotNull(), order_by))

    groups = OrderedGroups.of(
        tables.record_audit, ["record_id"], ["created_at", "audit_id"]
    )
    slice_aggregates = groups.per_slice(
        F.count_if(is_export).alias("n_exports"),
        F.count_if(is_import).alias("n_imports"),
        F.min(F.when(is_export, F.col("created_at"))).alias("first_exported_at"),
        F.min(F.when(is_import, F.col("created_at"))).alias("first_imported_at"),
        concat_path(audit_order, status_code),
        last_non_null("run_id", audit_order).alias("last_run_id"),
        last_non_null("error_message", audit_order).alias("last_error"),
    )
    return slice_aggregates.groupBy("record_id").agg(
        *(F.sum(name).alias(name) for name in ("n_exports", "n_imports")),
        *(
            F.min(name).alias(name)
            for name in ("first_exported_at", "first_imported_at")
        ),
        concat_path(SLICE_COLUMN, F.col("path")),
        *(
            last_non_null(name, F.struct(SLICE_COLUMN)).alias(name)
            for name in ("last_run_id", "last_error")
        ),
    )


def compute_latencies(tables: Tables) -> DataFrame:
    """Return each received record's `seconds` from creation to first arrival, and arrival `day`."""
    received = with_company_id(
        tables.inbox.dropna(subset="created_at"), tables.branches
    )
    return received.join(get_first_arrivals(tables), "record_id").select(
        "record_id",
        "company_id",
        F.col("arrived_at").cast("date").alias("day"),
        interval_to_seconds(F.col("arrived_at") - F.col("created_at")).alias("seconds"),
    )


def compute_daily_latency(
    tables: Tables, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact latency percentiles per company and arrival day.

    Uses the nearest-rank method because Spark's exact aggregate holds a whole group in memory.
    """
    group_keys = ["company_id", "day"]
    latencies = materialize(compute_latencies(tables), "latencies")
    ranked = OrderedGroups.of(latencies, group_keys, ["seconds", "record_id"]).scan(
        n_before=position(), n_all=group_size()
    )

    def percentile(p: int) -> Column:
        is_at_or_above_rank = (F.col("n_before") + 1) * 100 >= F.col("n_all") * p
        return F.min(F.when(is_at_or_above_rank, F.col("seconds"))).alias(
            f"p{p}_seconds"
        )

    return ranked.groupBy(group_keys).agg(
        F.count("*").alias("n_records"),
        *map(percentile, percentiles),
        F.max("seconds").alias("max_seconds"),
        F.count_if(F.col("seconds") > 3600).alias("n_over_hour"),
    )


def estimate_latency_percentiles(
    tables: Tables, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate all-time latency percentiles per company, with a rank error of at most 1/`accuracy`."""
    approx_percentiles = F.percentile_approx(
        "seconds", [p / 100 for p in percentiles], accuracy
    )
    estimates = (
        approx_percentiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)
    )
    return (
        compute_latencies(tables)
        .groupBy("company_id")
        .agg(F.count("*").alias("n_records"), *estimates)
    )


def compute_redelivery_rates(tables: Tables) -> DataFrame:
    """Compute the count and rate of imports per branch that replay an already received record.

    First imports are found by aggregation and replays by subtraction, avoiding a per-record sort.
    """
    imports = get_import_audit_rows(tables)
    first_imports = imports.groupBy("record_id").agg(
        F.min_by("run_id", F.struct("created_at", "audit_id")).alias("run_id")
    )
    combined = union_all([imports.select("run_id"), first_imports])
    per_run = combined.groupBy("run_id").agg(
        F.count_if(F.col("record_id").isNull()).alias("n_imports"),
        F.count("record_id").alias("n_originals"),
    )
    n_imports = F.sum("n_imports")
    n_replays = n_imports - F.sum("n_originals")
    return (
        per_run.join(tables.run_log.dropna(subset="branch_id"), "run_id")
        .groupBy("branch_id")
        .agg(
            F.count("*").alias("n_runs"),
            n_imports.alias("n_imports"),
            n_replays.alias("n_replays"),
            (n_replays / n_imports).alias("replay_rate"),
            F.count_if(F.col("n_originals") == 0).alias("n_wasted_runs"),
        )
    )


def find_audit_gaps(tables: Tables) -> DataFrame:
    """Find records whose state has no matching audit entry, and imports missing from the inbox."""
    catalog = tables.catalog
    successful_runs = tables.run_log.filter(
        catalog.matches("run_status_id", RunStatus.SUCCESS)
    )
    is_import = catalog.matches("status_id", IMPORTED)
    success_flags = successful_runs.select("run_id", F.lit(True).alias("run_succeeded"))
    audit_flags = join_lookup(
        tables.record_audit, success_flags, "run_id", "left", "record_id"
    ).select(
        "record_id",
        catalog.matches("status_id", EXPORTED).alias("exported"),
        is_import.alias("imported"),
        (is_import & F.col("run_succeeded")).alias("imported_well"),
    )
    sent_records = filter_by_status(
        tables.change_log, catalog, Status.SENT, Status.CLAIMED
    )
    record_flags = union_all(
        [
            audit_flags,
            sent_records.select("record_id", F.lit(True).alias("shipped")),
            tables.inbox.select("record_id", F.lit(True).alias("held")),
        ]
    )
    # A finding is reported when a record has the first flag but not the second.
    rules = {
        "no_export_audit": ("shipped", "exported"),
        "no_import_audit": ("held", "imported"),
        "vanished": ("imported", "held"),
        "no_successful_run": ("imported", "imported_well"),
    }
    violations = (
        F.when((F.count_if(flag) > 0) & (F.count_if(required_flag) == 0), name)
        for name, (flag, required_flag) in rules.items()
    )
    per_record = record_flags.groupBy("record_id").agg(
        F.array(*violations).alias("findings"),
        F.count("exported").alias("n_audit_rows"),
    )
    finding = F.explode("findings").alias("finding")
    return per_record.select("record_id", finding, "n_audit_rows").dropna(
        subset="finding"
    )


def match_exports_to_imports(
    audit_rows: DataFrame,
    catalog: Catalog,
    clock_skew: float = 60,
    deadline: float = 600,
) -> DataFrame:
    """Match each export to the record's next import and classify it as on time, late or missing.

    `clock_skew` and `deadline` are in seconds. An import may be timestamped up to `clock_skew`
    before its export. Exports and imports are scanned on one timeline per record, which avoids a
    many-to-many join.
    """
    is_import = catalog.matches("status_id", IMPORTED)
    created_at = F.col("created_at")
    timeline = filter_by_status(audit_rows, catalog, EXPORTED, IMPORTED).select(
        "audit_id",
        "record_id",
        "created_at",
        is_import.alias("is_import"),
        F.when(is_import, created_at)
        .otherwise(created_at - interval_lit(seconds=clock_skew))
        .alias("counts_from"),
    )
    matched = OrderedGroups.of(
        timeline, ["record_id"], ["counts_from", "is_import", "audit_id"]
    ).scan(imported_at=first_after(F.when(F.col("is_import"), created_at)))
    outcome = (
        F.when(F.col("imported_at").isNull(), "missing")
        .when(
            F.col("imported_at") <= created_at + interval_lit(seconds=deadline),
            "on_time",
        )
        .otherwise("late")
    )
    return matched.filter(~F.col("is_import")).select(
        "audit_id",
        "record_id",
        created_at.alias("exported_at"),
        "imported_at",
        outcome.alias("outcome"),
    )


def sample_received_records(
    tables: Tables, per_company: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a deterministic uniform sample of received records per company, with sampling weights."""
    records = with_company_id(tables.inbox, tables.branches).select(
        "record_id", "company_id", F.xxhash64(F.lit(seed), "record_id").alias("lot")
    )
    sampled = OrderedGroups.of(records, ["company_id"], ["lot", "record_id"]).head(
        per_company, "n"
    )
    company_counts = (
        with_company_id(
            tables.inbox.groupBy("branch_id").count(), tables.branches, salt_by=None
        )
        .groupBy("company_id")
        .agg(F.sum("count").alias("n_company"))
    )
    weight = F.col("n_company") / F.least("n_company", F.lit(per_company))
    return sampled.join(company_counts, "company_id").select(
        "record_id", "company_id", "n_company", weight.alias("weight")
    )
