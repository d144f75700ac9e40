"""Tune controller settings per link by replaying the link's telemetry under each candidate."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logferry.frames import first_per_key, union_all
from logferry.functions import controller
from logferry.functions.times import timestamp_lit
from logferry.models.link_cost import fit_link_costs
from logferry.operators import links
from logferry.operators.joins import join_dimension
from logferry.operators.recurrence import Measure, Recurrence
from logferry.policy import DEPLOYED_POLICY, SETTING_NAMES, Policy
from logferry.sources.scratch import materialize
from logferry.sources.tables import Tables

ALPHAS = (0.05, 0.1, 0.2, 0.25, 0.35, 0.5, 0.75, 1.0)
_TIE_TOLERANCE = 1e-9  # Mean errors within this tolerance are treated as equal.

# Candidates evaluated alongside user-supplied policies: the deployed policy and stricter variants.
BUILT_IN_POLICIES = (
    DEPLOYED_POLICY,
    *(
        replace(
            DEPLOYED_POLICY, target_seconds=target, over_factor=1.1, under_factor=0.85
        )
        for target in (2.0, 2.5, 3.0, 3.5)
    ),
)


def tune_smoothing(
    probes: DataFrame, alphas: Sequence[float] = ALPHAS, min_probes: int = 10
) -> DataFrame:
    """Return, for each link, the EMA smoothing factor that best predicts the next valid speed."""

    def build_ema_state(value: Column) -> Column:
        return F.struct(value.alias("mbps"))

    def absolute_error(state: Column, probe: Column) -> Column:
        return F.when(state.mbps != controller.UNSET, F.abs(probe.mbps - state.mbps))

    valid_probes = links.to_probe_events(probes).dropna(subset="mbps").drop("kind")
    alpha_grid = F.array(*(F.struct(F.lit(alpha).alias("alpha")) for alpha in alphas))
    trials = Recurrence.over(valid_probes, ["link_id"], ["seq"]).for_each(
        alpha_grid, key="alpha"
    )
    totals = trials.totals(
        build_ema_state(F.lit(controller.UNSET)),
        lambda state, probe: build_ema_state(
            controller.update_ema(state.mbps, probe.mbps, F.col("alpha"))
        ),
        n_probes=lambda *_: F.lit(1.0),
        error=absolute_error,
    )
    mean_errors = (
        totals.filter(F.col("n_probes") >= max(min_probes, 2))
        .withColumn("error", F.col("error") / (F.col("n_probes") - 1))
        .withColumn("lowest", F.min("error").over(Window.partitionBy("link_id")))
    )
    best = F.min(
        F.when(
            F.col("error") <= F.col("lowest") + _TIE_TOLERANCE,
            F.struct("alpha", "error"),
        )
    )
    is_deployed = F.col("alpha") == DEPLOYED_POLICY.speed_alpha
    return mean_errors.groupBy("link_id").agg(
        F.max("n_probes").cast("bigint").alias("n_probes"),
        best["alpha"].alias("best_alpha"),
        best["error"].alias("best_error"),
        F.max(F.when(is_deployed, F.col("error"))).alias("deployed_error"),
    )


def learn_policies(
    tables: Tables,
    policies: Mapping[int, Policy],
    cutoff: datetime,
    target_seconds: float = DEPLOYED_POLICY.target_seconds,
    max_slow_share: float = 0.1,
) -> DataFrame:
    """Select, for each link, the policy that delivers the most records within the batch time target.

    A policy qualifies if at most `max_slow_share` of its simulated batches before `cutoff` exceed
    the target. If none qualifies, the one with the lowest slow share is selected. The built-in
    policies are also evaluated, using unused ids from 0 downwards, and ties go to the deployed
    policy. The result reports record counts and slow shares for the held-out test period (from
    `cutoff` on), for both the selected and the deployed policy.
    """
    deployed_id = min([1, *policies]) - 1
    candidates = {
        **policies,
        **{deployed_id - i: p for i, p in enumerate(BUILT_IN_POLICIES)},
    }
    scores = _simulate_policies(
        _build_telemetry_with_costs(tables, cutoff), candidates, target_seconds
    )

    def get_deployed_metric(name: str) -> Column:
        deployed_value = F.when(F.col("policy_id") == deployed_id, F.col(name))
        return F.max(deployed_value).over(Window.partitionBy("link_id"))

    with_baseline = scores.withColumns(
        {
            f"deployed_{name}": get_deployed_metric(name)
            for name in ("test_records", "test_slow_share")
        }
    )
    ranking = [
        F.greatest("train_slow_share", F.lit(max_slow_share)),
        F.desc("train_records"),
        F.col("policy_id") != deployed_id,
        "policy_id",
    ]
    best = first_per_key(with_baseline, ["link_id"], ranking).drop(
        "train_records", "train_slow_share"
    )
    selected = F.filter(
        links.policies_to_array(candidates),
        lambda entry: entry.policy_id == best.policy_id,
    )
    return best.withColumns({name: selected[0][name] for name in SETTING_NAMES})


def _build_telemetry_with_costs(tables: Tables, cutoff: datetime) -> DataFrame:
    """Build telemetry with per-transmission costs for estimating the duration of any batch size.

    The recorded duration is split into `fixed_seconds` and `record_seconds` in proportion to the
    link's fitted costs. Without a plausible fit, all of it is attributed to the per-record cost.
    """
    transmissions = tables.link_transmissions.filter("attempted > 0 AND seconds > 0")
    is_test = F.col("ts") >= timestamp_lit(cutoff)
    costs = fit_link_costs(transmissions.filter(~is_test))
    valid_costs = materialize(
        costs.filter("overhead_seconds > 0 AND record_seconds > 0"), "costs"
    )
    fitted_seconds = F.col("overhead_seconds") + F.col("record_seconds") * F.col(
        "attempted"
    )
    fixed_seconds = F.coalesce(
        F.col("seconds") * F.col("overhead_seconds") / fitted_seconds, F.lit(0.0)
    )
    with_costs = join_dimension(
        transmissions, valid_costs, "link_id", salt_by="seq", how="left"
    ).select(
        "link_id",
        "seq",
        F.lit(controller.TRANSMISSION).alias("kind"),
        F.least(F.greatest(controller.success_rate(), F.lit(0)), F.lit(1)).alias(
            "success_rate"
        ),
        fixed_seconds.alias("fixed_seconds"),
        ((F.col("seconds") - fixed_seconds) / F.col("attempted")).alias(
            "record_seconds"
        ),
        is_test.alias("is_test"),
    )
    return union_all([links.to_probe_events(tables.link_probes), with_costs])


def _simulate_policies(
    events: DataFrame, policies: Mapping[int, Policy], target_seconds: float
) -> DataFrame:
    """Compute train and test delivered records and slow batch share per link and policy.

    Unlike in a plain backtest, the controller observes the estimated duration for its own batch
    size, and sends nothing while the gate is closed (the smoothed speed is not positive).
    """
    trials, settings = links.build_policy_trials(events, policies)

    def estimate_seconds(state: Column, event: Column) -> Column:
        return event.fixed_seconds + event.record_seconds * state.batch_size

    def estimate_delivered(state: Column, event: Column) -> Column:
        return event.success_rate * state.batch_size

    def transition(state: Column, event: Column) -> Column:
        seconds_per_record = F.try_divide(
            estimate_seconds(state, event), estimate_delivered(state, event)
        )
        simulated_event = event.withField("seconds_per_record", seconds_per_record)
        should_update = (event.kind == controller.PROBE) | (state.ema_mbps > 0)
        return F.when(
            should_update, controller.next_state(state, simulated_event, settings)
        ).otherwise(state)

    def restrict_to_period(is_test: bool, measure: Measure) -> Measure:
        return lambda state, event: F.when(
            (event.is_test == is_test) & (state.ema_mbps > 0),
            measure(state, event).cast("double"),
        )

    periods = {"train": False, "test": True}
    measures = {
        "records": estimate_delivered,
        "batches": lambda *_: F.lit(1),
        "slow": lambda state, event: estimate_seconds(state, event) > target_seconds,
    }
    totals = trials.totals(
        controller.initial_state(settings),
        transition,
        **{
            f"{period}_{name}": restrict_to_period(is_test, measure)
            for period, is_test in periods.items()
            for name, measure in measures.items()
        },
    )
    return totals.select(
        "link_id",
        "policy_id",
        F.col("test_batches").cast("bigint"),
        *(f"{period}_records" for period in periods),
        *(
            F.try_divide(f"{p}_slow", f"{p}_batches").alias(f"{p}_slow_share")
            for p in periods
        ),
    )
