"""Link telemetry reports: outages, availability and speed anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.frames import union_all
from logferry.functions import controller
from logferry.functions.times import interval_to_seconds, truncate_to_day, interval_lit
from logferry.operators.links import deduplicate_probes
from logferry.operators.ordered import (
    OrderedGroups,
    first_after,
    last_before,
    sum_before,
)
from logferry.operators.selection import with_company_id
from logferry.sources.scratch import materialize
from logferry.sources.tables import Tables


def find_outages(probes: DataFrame) -> DataFrame:
    """Find streaks of invalid probes. `ended_at` is the time of the next valid probe, if any."""
    is_valid = F.col("mbps").isNotNull()
    # Gaps and islands: `spell` groups consecutive invalid probes with the next valid probe.
    with_streak_id = OrderedGroups.of(
        deduplicate_probes(probes), ["link_id"], ["seq"]
    ).scan(spell=sum_before(is_valid))
    streaks = with_streak_id.groupBy("link_id", "spell").agg(
        F.min("seq").alias("start_seq"),
        F.min_by("ts", "seq").alias("started_at"),
        F.count_if(~is_valid).alias("n_probes"),
        F.max(F.when(is_valid, F.col("ts"))).alias("ended_at"),
    )
    return streaks.filter(F.col("n_probes") > 0).drop("spell")


def count_changes_during_outages(tables: Tables) -> DataFrame:
    """Return each outage with `n_changes`, the number of changes the link's company made during it.

    Outages may overlap when clocks jump. To avoid a range join with the changes, this takes the
    difference between the running change counts at the start and end of each outage.
    """
    outages = materialize(find_outages(tables.link_probes), "outages")
    outage = F.struct("start_seq", "started_at", "n_probes", "ended_at").alias("outage")
    boundaries = (
        outages.select(
            "link_id",
            outage,
            F.col(time_column).alias("time"),
            F.lit(sign).alias("sign"),
        )
        for time_column, sign in (("started_at", -1), ("ended_at", 1))
    )
    records = tables.change_log.dropna(subset="created_at")
    changes = with_company_id(records, tables.branches).select(
        F.col("company_id").alias("link_id"),
        F.col("created_at").alias("time"),
        F.xxhash64("record_id").alias("change"),
    )
    # Boundary rows have a null `change`, so they sort before changes with the same timestamp.
    # The end of an ongoing outage sorts last.
    timeline = union_all([*boundaries, changes]).withColumn(
        "is_open", F.col("time").isNull()
    )
    with_running_count = OrderedGroups.of(
        timeline, ["link_id"], ["is_open", "time", "change"]
    ).scan(n_before=sum_before(F.col("change").isNotNull()))
    n_changes = F.greatest(F.sum(F.col("n_before") * F.col("sign")), F.lit(0))
    return (
        with_running_count.dropna(subset="sign")
        .groupBy("link_id", "outage")
        .agg(n_changes.alias("n_changes"))
        .select("link_id", "outage.*", "n_changes")
    )


def compute_daily_availability(tables: Tables) -> DataFrame:
    """Compute uptime and downtime per link and day. A probe's state applies until the next probe."""
    probes = deduplicate_probes(tables.link_probes)
    periods = OrderedGroups.of(probes, ["link_id"], ["ts", "seq"]).scan(
        until=first_after(F.col("ts"))
    )
    days = F.sequence(F.col("ts").cast("date"), F.col("until").cast("date"))
    start = F.greatest("ts", truncate_to_day(F.col("day")))
    end = F.least("until", truncate_to_day(F.date_add("day", 1)))
    daily_periods = (
        periods.filter("until > ts")
        .withColumn("day", F.explode(days))
        .filter(end > start)
    )
    uptime, downtime = (
        F.coalesce(
            interval_to_seconds(F.sum(F.when(condition, end - start))), F.lit(0.0)
        )
        for condition in (F.col("mbps").isNotNull(), F.col("mbps").isNull())
    )
    return daily_periods.groupBy("link_id", "day").agg(
        uptime.alias("up_seconds"),
        downtime.alias("down_seconds"),
        (uptime / (uptime + downtime)).alias("availability"),
    )


def join_transmissions_to_probes(tables: Tables, max_age_hours: float = 6) -> DataFrame:
    """As-of join each transmission to its link's latest valid probe within `max_age_hours`, if any."""
    probes = deduplicate_probes(tables.link_probes).dropna(subset="mbps")
    transmissions = tables.link_transmissions.select(
        "link_id", "seq", "ts", controller.success_rate().alias("success_rate")
    ).dropna(subset="success_rate")
    is_transmission = F.col("mbps").isNull()
    timeline = union_all([probes, transmissions.distinct()]).withColumn(
        "sent", is_transmission
    )
    matched = OrderedGroups.of(timeline, ["link_id"], ["ts", "sent", "seq"]).scan(
        probe=last_before(F.when(~is_transmission, F.struct("seq", "mbps", "ts")))
    )
    probe_age = F.col("ts") - F.col("probe.ts")
    is_recent = probe_age <= interval_lit(hours=max_age_hours)
    return matched.filter("sent").select(
        "link_id",
        "seq",
        "success_rate",
        F.when(is_recent, F.col("probe.seq")).alias("probe_seq"),
        F.when(is_recent, F.col("probe.mbps")).alias("mbps"),
        F.when(is_recent, interval_to_seconds(probe_age)).alias("probe_age_seconds"),
    )


def find_speed_anomalies(
    tables: Tables, n_recent: int = 20, threshold_ratio: float = 0.25
) -> DataFrame:
    """Find valid probes slower than `threshold_ratio` times the link's rolling median speed.

    The median is taken over the previous `n_recent` valid probes.
    """
    valid_probes = deduplicate_probes(tables.link_probes).dropna(subset="mbps")
    with_recent_speeds = OrderedGroups.of(valid_probes, ["link_id"], ["seq"]).rolling(
        n_recent,
        lambda window: {
            "recent": F.collect_list("mbps").over(window.rowsBetween(-n_recent, -1))
        },
    )
    full_windows = with_recent_speeds.filter(F.size("recent") == n_recent).withColumn(
        "recent", F.sort_array("recent")
    )
    median = (F.get("recent", (n_recent - 1) // 2) + F.get("recent", n_recent // 2)) / 2
    return full_windows.select(
        "link_id", "seq", "ts", "mbps", median.alias("baseline_mbps")
    ).filter(F.col("mbps") < F.col("baseline_mbps") * threshold_ratio)
