"""Streaming jobs that update link state and link alerts as telemetry arrives.

Both depend on the order of a link's events. Their state is stored in a table, because per-key
streaming state would sort a hot link's entire micro-batch in one task and be unreadable by other
jobs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logferry.frames import union_all
from logferry.operators import links
from logferry.operators.joins import join_dimension
from logferry.operators.ordered import OrderedGroups, last_before, sum_before
from logferry.plans.links import update_link_states
from logferry.policy import DEPLOYED_POLICY, Policy
from logferry.sources.store import Step, Store
from logferry.streaming.runner import start_step_stream

FAILURE_ALERT_THRESHOLD = 3


def start_link_states(
    probes: DataFrame,
    transmissions: DataFrame,
    store: Store,
    policy: Policy = DEPLOYED_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `link_states` table and write each micro-batch's links to `link_updates`.

    `link_updates` holds each link's state and `n_skipped`, its count of duplicate or late events.
    """

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        states_df = update_link_states(step, batch_df, policy)
        counts_df = batch_df.groupBy("link_id").agg(F.count("*").alias("n_offered"))
        n_skipped = F.col("n_offered") - F.col("n_events")
        previous_states_df = step.past.latest("link_states")
        if previous_states_df is not None:
            previous_counts_df = previous_states_df.select(
                "link_id", F.col("n_events").alias("n_earlier")
            )
            counts_df = counts_df.join(previous_counts_df, "link_id", "left")
            n_skipped += F.coalesce("n_earlier", F.lit(0))
        updates_df = states_df.join(counts_df, "link_id")
        step.write(
            "link_updates",
            updates_df.select(*states_df.columns, n_skipped.alias("n_skipped")),
        )

    return start_step_stream(
        links.union_telemetry(probes, transmissions), store, process_batch, every
    )


def start_link_alerts(
    probes: DataFrame,
    store: Store,
    threshold: int = FAILURE_ALERT_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Append to `link_alerts` when a link fails `threshold` consecutive probes, and on recovery."""

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        streaks_df = _compute_failure_streaks(
            batch_df, step.past.latest("link_streaks")
        )
        is_valid = F.col("n_failed") == 0
        streak_before = F.col("streak_before")
        alert = F.when(is_valid & (streak_before >= threshold), "up").when(
            ~is_valid & (streak_before == threshold - 1), "down"
        )
        n_failed = (streak_before + F.col("n_failed")).alias("n_failed")
        alerts_df = streaks_df.select(
            "link_id", "seq", "ts", alert.alias("alert"), n_failed
        )
        streak_after = F.when(is_valid, 0).otherwise(streak_before + F.col("n_failed"))
        current_streaks_df = streaks_df.groupBy("link_id").agg(
            F.max("seq").alias("seq"), F.max_by(streak_after, "seq").alias("n_failed")
        )
        step.write_all(
            {"link_alerts": alerts_df.dropna(), "link_streaks": current_streaks_df}
        )

    return start_step_stream(probes, store, process_batch, every)


def _compute_failure_streaks(
    probes: DataFrame, previous_streaks_df: DataFrame | None
) -> DataFrame:
    """Return new probes with `streak_before`, the number of consecutive failures just before each.

    A link's previous streak is included as one row with a null `ts` and `n_failed` failures.
    """
    n_failed = F.col("mbps").isNull().cast("bigint").alias("n_failed")
    df = links.deduplicate_probes(probes).select("link_id", "seq", "ts", n_failed)
    if previous_streaks_df is not None:
        last_seq_df = previous_streaks_df.select(
            "link_id", F.col("seq").alias("last_seq")
        )
        joined_df = join_dimension(
            df, last_seq_df, "link_id", salt_by="seq", how="left"
        )
        new_probes_df = joined_df.filter("last_seq IS NULL OR seq > last_seq")
        df = union_all([new_probes_df.drop("last_seq"), previous_streaks_df])
    running_totals = OrderedGroups.of(df, ["link_id"], ["seq"]).with_scanned(
        all_before=sum_before(F.col("n_failed"))
    )
    scanned_df = running_totals.scan(
        ended=last_before(F.when(F.col("n_failed") == 0, F.col("all_before")))
    )
    return scanned_df.withColumn(
        "streak_before", F.col("all_before") - F.coalesce("ended", F.lit(0))
    )
