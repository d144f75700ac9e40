"""Run the batch size controller over the telemetry of all links in parallel."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.frames import first_per_key, union_all
from logferry.functions import controller
from logferry.operators.joins import join_dimension
from logferry.operators.recurrence import Recurrence, Transition
from logferry.operators.selection import Quota
from logferry.policy import DEPLOYED_POLICY, SETTING_NAMES, Policy, Settings

EVENT_ORDER = ("seq", "kind")  # Clocks can jump, so `ts` is not reliable for ordering.
STATE_COLUMNS = ("ema_mbps", "ema_seconds", "batch_size", "effective_size")


def to_probe_events(probes: DataFrame) -> DataFrame:
    """Convert probes to telemetry events; `mbps` is null for failed probes."""
    kind = F.lit(controller.PROBE).alias("kind")
    return probes.select("link_id", "seq", kind, controller.probe_mbps().alias("mbps"))


def to_transmission_events(transmissions: DataFrame) -> DataFrame:
    """Convert transmissions to telemetry events; metrics that cannot be computed are null."""
    return transmissions.select(
        "link_id",
        "seq",
        F.lit(controller.TRANSMISSION).alias("kind"),
        controller.success_rate().alias("success_rate"),
        controller.seconds_per_record().alias("seconds_per_record"),
    )


def union_telemetry(probes: DataFrame, transmissions: DataFrame) -> DataFrame:
    """Union probes and transmissions into a single batch or streaming DataFrame of events."""
    return union_all([to_probe_events(probes), to_transmission_events(transmissions)])


def deduplicate_probes(probes: DataFrame) -> DataFrame:
    """Return distinct probes with their `ts` and `mbps`; `mbps` is null for invalid probes."""
    return probes.select(
        "link_id", "seq", "ts", controller.probe_mbps().alias("mbps")
    ).distinct()


def with_effective_size(states: DataFrame) -> DataFrame:
    """Add `effective_size`: the batch size if the link's last probe succeeded, otherwise 0."""
    size = F.when(F.col("ema_mbps") > 0, F.col("batch_size")).otherwise(0)
    return states.withColumn("effective_size", size)


def link_states(
    events: DataFrame,
    policy: Policy = DEPLOYED_POLICY,
    saved_states: DataFrame | None = None,
) -> DataFrame:
    """Compute each link's final controller state, with `n_events`, `last_seq` and `last_kind`.

    `saved_states` is a previous result to resume from. Events it already covers are skipped.
    """
    settings = policy.as_columns()
    start_state = controller.initial_state(settings)
    n_events = F.col("n_events")
    if saved_states is None:
        recurrence = _group_by_link(events)
    else:
        resumed_state = controller.build_state(
            F.col("ema_mbps"), F.col("ema_seconds"), F.col("batch_size")
        )
        previous = saved_states.select(
            "link_id", resumed_state.alias("resumed"), n_events.alias("n_earlier")
        )
        recurrence = _group_by_link(
            _filter_new_events(events, saved_states)
        ).with_group_columns(previous)
        start_state = F.coalesce("resumed", start_state)
        n_events = n_events + F.coalesce("n_earlier", F.lit(0))

    final = recurrence.final(start_state, _make_transition(settings))
    cursor = (F.col("last_event")[name].alias(f"last_{name}") for name in EVENT_ORDER)
    states = with_effective_size(
        final.select("link_id", *cursor, n_events.alias("n_events"), "state.*")
    )
    if saved_states is None:
        return states
    newest_first = [F.desc("last_seq"), F.desc("last_kind")]
    return first_per_key(states.unionByName(saved_states), ["link_id"], newest_first)


def build_adaptive_quota(states: DataFrame, policy: Policy = DEPLOYED_POLICY) -> Quota:
    """Build a quota limiting each company to its link's effective size; `link_id` is the company id."""
    limits = states.select(
        F.col("link_id").alias("company_id"),
        F.col("effective_size").alias("batch_size"),
    )
    return Quota(batch_size=policy.max_size, limits=limits)


def compute_speed_history(
    probes: DataFrame, policy: Policy = DEPLOYED_POLICY
) -> DataFrame:
    """Return each probe's speed (-1 if it failed) with the resulting speed EMA and `gate_open` flag."""
    settings = policy.as_columns()

    def build_speed_state(value: Column) -> Column:
        return F.struct(value.alias("ema_mbps"))

    history = _group_by_link(to_probe_events(probes)).history(
        build_speed_state(F.lit(controller.UNSET)),
        lambda state, probe: build_speed_state(
            controller.next_speed_ema(state.ema_mbps, probe.mbps, settings)
        ),
    )
    return history.select(
        "link_id",
        "event.seq",
        F.coalesce("event.mbps", F.lit(controller.UNSET)).alias("mbps"),
        "after.ema_mbps",
        (F.col("after.ema_mbps") > 0).alias("gate_open"),
    )


def compute_batch_size_history(
    transmissions: DataFrame, policy: Policy = DEPLOYED_POLICY
) -> DataFrame:
    """Return each transmission with the controller's `action` and the resulting state."""
    settings = policy.as_columns()
    events = to_transmission_events(transmissions).withColumn(
        "mbps", F.lit(None).cast("double")
    )
    history = _group_by_link(events).history(
        controller.initial_state(settings), _make_transition(settings)
    )
    decision = controller.decide_batch_size(
        history.before.batch_size,
        history.after.ema_seconds,
        history.event.success_rate,
        settings,
    )
    return history.select(
        "link_id",
        "event.seq",
        decision["action"].alias("action"),
        "event.success_rate",
        "event.seconds_per_record",
        "after.ema_seconds",
        "after.batch_size",
    )


def policies_to_array(policies: Mapping[int, Policy]) -> Column:
    """Convert policies to a literal array of structs with `policy_id` and the settings."""

    def to_struct(policy_id: int, policy: Policy) -> Column:
        settings = (value.alias(name) for name, value in policy.as_columns().items())
        return F.struct(F.lit(policy_id).cast("bigint").alias("policy_id"), *settings)

    if not policies:
        return F.array_repeat(
            to_struct(0, DEPLOYED_POLICY), 0
        )  # Empty array with the right element type.
    return F.array(*(to_struct(*item) for item in policies.items()))


def build_policy_trials(
    events: DataFrame, policies: Mapping[int, Policy]
) -> tuple[Recurrence, Settings]:
    """Return a recurrence per link and policy, and the settings columns. Events are shuffled once."""
    trials = _group_by_link(events).for_each(
        policies_to_array(policies), key="policy_id"
    )
    return trials, {name: F.col(name) for name in SETTING_NAMES}


def backtest_policies(events: DataFrame, policies: Mapping[int, Policy]) -> DataFrame:
    """Return the final controller state of each link under each policy."""
    trials, settings = build_policy_trials(events, policies)
    final = trials.final(controller.initial_state(settings), _make_transition(settings))
    start_size = settings["initial_size"].alias("start_size")
    return with_effective_size(
        final.select("policy_id", "link_id", start_size, "state.*")
    )


def _filter_new_events(events: DataFrame, saved_states: DataFrame) -> DataFrame:
    """Keep events after their link's saved cursor, and all events of links without a saved state."""
    cursor = F.struct(*(F.col(f"last_{name}").alias(name) for name in EVENT_ORDER))
    cursors = saved_states.select("link_id", cursor.alias("cursor"))
    joined = join_dimension(events, cursors, "link_id", salt_by="seq", how="left")
    is_new = F.col("cursor").isNull() | (F.struct(*EVENT_ORDER) > F.col("cursor"))
    return joined.filter(is_new).drop("cursor")


def _group_by_link(events: DataFrame) -> Recurrence:
    return Recurrence.over(events, ["link_id"], EVENT_ORDER)


def _make_transition(settings: Settings) -> Transition:
    return lambda state, event: controller.next_state(state, event, settings)
