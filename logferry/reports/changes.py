"""Change log reports: volumes, hot rows, late arrivals and cross-branch changes."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logferry.functions.ids import is_set
from logferry.functions.records import payload_bytes, payload_digest, row_key
from logferry.functions.times import interval_to_seconds, interval_lit
from logferry.operators.components import connected_components
from logferry.operators.joins import join_lookup
from logferry.operators.ordered import OrderedGroups, last_before, max_before
from logferry.operators.selection import with_company_id, with_business_key
from logferry.operators.versions import get_row_versions
from logferry.schema import BUSINESS_KEY
from logferry.sources.scratch import materialize
from logferry.sources.tables import Tables

# 2^13 registers give a standard error of 1.2% in at most 8 KiB per sketch.
_SKETCH_LOG_REGISTERS = 13


def compute_daily_volume(tables: Tables) -> DataFrame:
    """Count changes per company, table and day, with each table's share of the company's day."""
    records = tables.change_log.dropna(subset=["table_id", "created_at"]).withColumns(
        {
            "day": F.col("created_at").cast("date"),
            "row_key": row_key(),
            "n_bytes": payload_bytes(),
        }
    )
    volumes = (
        with_company_id(records, tables.branches)
        .groupBy("company_id", "table_id", "day")
        .agg(
            F.count("*").alias("n_changes"),
            F.count_if("is_delete").alias("n_deletes"),
            F.count_distinct("row_key").alias("n_rows"),
            F.sum("n_bytes").alias("payload_bytes"),
        )
    )
    day_total = F.sum("n_changes").over(Window.partitionBy("company_id", "day"))
    return volumes.withColumn("day_share", F.col("n_changes") / day_total)


def compute_lateness_profile(tables: Tables) -> DataFrame:
    """Summarize event-time lateness per company, separately for station and other changes."""
    # Break sequence number ties by timestamp so that tied records never make each other late.
    order_by = ["origin_seq", "created_at", "record_id"]
    records = with_company_id(
        tables.change_log.dropna(subset=order_by), tables.branches
    ).select("company_id", is_set("source_station_id").alias("from_station"), *order_by)
    created_at = F.col("created_at")
    with_running_max = OrderedGroups.of(records, ["company_id"], order_by).scan(
        latest=max_before(created_at)
    )
    lateness = F.greatest("latest", created_at) - created_at
    return with_running_max.groupBy("company_id", "from_station").agg(
        F.count("*").alias("n_records"),
        F.count_if(lateness > interval_lit(hours=1)).alias("n_over_hour"),
        F.count_if(lateness > interval_lit(days=1)).alias("n_over_day"),
        interval_to_seconds(F.max(lateness)).alias("max_late_seconds"),
    )


def cross_branch_conflicts(tables: Tables, within_seconds: float = 3600) -> DataFrame:
    """Find consecutive, differing row versions written by two branches within `within_seconds`."""
    edit = F.struct(payload_digest().alias("payload"), "is_delete")
    records = tables.change_log.dropna(subset="created_at").withColumn("edit", edit)
    versions = get_row_versions(records, tables.branches).select(
        *BUSINESS_KEY, "origin_seq", "record_id", "branch_id", "created_at", "edit"
    )
    with_previous = OrderedGroups.of(
        versions, BUSINESS_KEY, ["origin_seq", "record_id"]
    ).scan(
        previous=last_before(F.struct("record_id", "branch_id", "created_at", "edit"))
    )
    gap = F.col("created_at") - F.col("previous.created_at")
    conflicts = with_previous.filter(
        "branch_id != previous.branch_id AND edit != previous.edit"
    )
    return conflicts.filter(F.abs(gap) <= interval_lit(seconds=within_seconds)).select(
        "record_id",
        F.col("previous.record_id").alias("previous_record_id"),
        *BUSINESS_KEY,
        "branch_id",
        F.col("previous.branch_id").alias("previous_branch_id"),
        interval_to_seconds(gap).alias("gap_seconds"),
    )


def find_exchange_groups(tables: Tables) -> DataFrame:
    """Assign each branch to its connected component, using shared changes as edges."""
    branches = tables.branches
    edges = (
        tables.change_log.filter(is_set("branch_id") & is_set("secondary_branch_id"))
        .select(F.col("branch_id").alias("a"), F.col("secondary_branch_id").alias("b"))
        .distinct()
    )
    for endpoint in ("a", "b"):
        edges = edges.join(
            branches.select(F.col("branch_id").alias(endpoint)), endpoint
        )
    components = connected_components(edges).withColumnRenamed("node", "branch_id")
    members = branches.join(components, "branch_id", "left").withColumn(
        "component", F.coalesce("component", "branch_id")
    )
    members = materialize(members, "members")
    groups = members.groupBy("component").agg(
        F.min("branch_id").alias("group_id"),
        F.count("*").alias("n_branches"),
        F.count_distinct("company_id").alias("n_companies"),
    )
    branch_groups = join_lookup(members, groups, "component", salt_by="branch_id")
    return branch_groups.drop("component", "company_id")


def build_daily_row_sketches(tables: Tables) -> DataFrame:
    """Return `n_changes` and a mergeable HyperLogLog `sketch` of changed rows per table and day."""
    records = with_business_key(
        tables.change_log.dropna(subset="created_at"), tables.branches
    )
    sketch = F.hll_sketch_agg(
        F.xxhash64("company_id", "row_key"), _SKETCH_LOG_REGISTERS
    )
    return records.groupBy(
        "table_id", F.col("created_at").cast("date").alias("day")
    ).agg(F.count("*").alias("n_changes"), sketch.alias("sketch"))


def estimate_changed_rows(sketches: DataFrame, n_days: int = 7) -> DataFrame:
    """Estimate distinct changed rows per table, daily and over a trailing `n_days` window."""
    day = F.col("day")
    exploded = sketches.withColumn(
        "end", F.explode(F.sequence(day, F.date_add(day, n_days - 1)))
    )
    is_window_end = day == F.col("end")
    estimates = exploded.groupBy("table_id", "end").agg(
        F.sum(F.when(is_window_end, F.col("n_changes"))).alias("n_changes"),
        F.sum(F.when(is_window_end, F.hll_sketch_estimate("sketch"))).alias("rows_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("rows_week"),
    )
    return estimates.dropna(subset="n_changes").withColumnRenamed("end", "day")


def find_hot_rows(tables: Tables, share: float = 0.02) -> DataFrame:
    """Find the business rows that account for at least `share` of a table's changes.

    Uses a frequent-items sketch per table instead of a count per row, so only sketches are
    shuffled. Estimates never undercount, and overcount by less than a tenth of `share` of the
    table's changes, so rows just below the threshold may also be returned.
    """
    max_items_tracked = math.ceil(30 / share)
    top_k = math.ceil(2 / share)
    item_expr = "concat(company_id, ':', row_key)"
    by_table = with_business_key(tables.change_log, tables.branches).groupBy("table_id")
    candidates = by_table.agg(
        F.count("*").alias("table_changes"),
        F.expr(f"approx_top_k({item_expr}, {top_k}, {max_items_tracked})").alias(
            "frequent"
        ),
    ).select("table_id", "table_changes", F.inline("frequent"))
    key_parts = F.split("item", ":", 2)
    return candidates.filter(F.col("count") / F.col("table_changes") >= share).select(
        "table_id",
        key_parts[0].cast("bigint").alias("company_id"),
        key_parts[1].alias("row_key"),
        "table_changes",
        F.col("count").alias("est_changes"),
    )
