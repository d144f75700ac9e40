from dataclasses import asdict, replace
from random import Random

import pytest

from logferry import DEPLOYED_POLICY, Policy, Tables
from logferry.operators import links
from logferry.operators.ordered import SLICE_ROWS_SETTING
from logferry.plans.links import load_telemetry, run_backtest, update_link_states
from tests import naive
from tests.building import (
    make_probe,
    collect_rows,
    make_transmission,
    values,
    write_tables,
)


def test_settings_are_clamped_to_valid_ranges():
    raw_settings = {
        "min_size": 40,
        "max_size": 8,
        "keep_factor": 85.0,
        "ok_rate": 0,
        "grow_step": None,
    }
    policy = Policy.from_settings(raw_settings)
    assert (policy.min_size, policy.max_size, policy.initial_size) == (40, 41, 40)
    assert (policy.keep_factor, policy.ok_rate, policy.grow_step) == (0.99, 0.5, 1.0)
    assert Policy().initial_size == 50


@pytest.mark.parametrize("target", [0, -1, float("nan")])
def test_target_seconds_must_be_positive(target):
    with pytest.raises(ValueError, match="target_seconds"):
        Policy(target_seconds=target)


def test_failed_probe_closes_gate_and_ema_recovers_gradually(make_tables):
    probes = [make_probe(1, seq, mbps) for seq, mbps in enumerate([8, 16, None, 8])]
    tables = make_tables(link_probes=[*probes, make_probe(1, 9) | {"seconds": 0.001}])
    history_df = links.compute_speed_history(tables.link_probes)
    assert values(history_df, "seq", "mbps", "ema_mbps", "gate_open") == [
        (0, 8, 8, True),
        (1, 16, 10, True),
        (2, -1, 0, False),
        (3, 8, 2, True),
        (9, -1, 0, False),
    ]


def test_batch_size_for_each_controller_action(make_tables):
    steps = [
        ((1.0, 20, 0), "cold", 20),
        ((1.0, 20, 20), "grow", 26),
        ((1.0, 0, 0), "skip", 26),
        ((6.0, 23, 23), "hold", 26),
        ((12.0, 23, 23), "slow", 20),
        ((2.0, 18, 9), "loss", 14),
        ((1.0, 13, 0), "loss", 8),
        ((1.0, 8, 0), "loss", 5),
    ]
    rows = [
        make_transmission(1, seq, *result) for seq, (result, *_) in enumerate(steps)
    ]
    history_df = links.compute_batch_size_history(
        make_tables(link_transmissions=rows).link_transmissions
    )
    expected = [(seq, action, size) for seq, (_, action, size) in enumerate(steps)]
    assert values(history_df, "seq", "action", "batch_size") == expected


def test_uses_double_precision_rounding_and_clamps_extreme_timings(make_tables):
    rows = [
        make_transmission(1, 0, 4.0, 40, 40),
        make_transmission(1, 1, 1.0, 40, 0),
        make_transmission(2, 0, 5e-324, 40, 40),
        make_transmission(3, 0, 1e-300, 40, 40),
        make_transmission(4, 0, 1.7e308, 1, 1),
    ]
    events_df = load_telemetry(make_tables(link_transmissions=rows))
    states_df = links.link_states(events_df, replace(DEPLOYED_POLICY, initial_size=40))
    assert values(states_df, "link_id", "batch_size") == [
        (1, 24),
        (2, 150),
        (3, 150),
        (4, 5),
    ]


def test_skewed_link_matches_reference_implementation_exactly(spark, tmp_path):
    rng = Random(0)
    results = (
        (rng.uniform(0.2, 2), 20, rng.choice([20] * 30 + [15])) for _ in range(30_000)
    )
    rows = [make_transmission(1, seq, *result) for seq, result in enumerate(results)]
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "6000")
    tables = Tables.from_folder(
        session, write_tables(tmp_path, link_transmissions=rows)
    )

    history_df = links.compute_batch_size_history(tables.link_transmissions)
    assert any("recurrence" in path for path in history_df.inputFiles())
    reference_states = naive.simulate_batch_sizes(rows, DEPLOYED_POLICY)
    expected = [(seq, *state) for seq, state in enumerate(reference_states)]
    assert values(history_df, "seq", "ema_seconds", "batch_size") == expected


def test_incremental_update_matches_full_recompute(spark, awkward_folder, store):
    events_df = load_telemetry(Tables.from_folder(spark, awkward_folder))
    update_link_states(
        store.step(0), events_df.filter("link_id != 2 AND seq < 40 OR link_id = 3")
    )
    incremental_df = update_link_states(
        store.step(1), events_df.filter("link_id = 2 OR seq > 20")
    )
    assert values(incremental_df, "link_id", "*") == values(
        links.link_states(events_df), "link_id", "*"
    )


@pytest.mark.parametrize("usable", [[], [{"policy_id": 2, "max_size": 0}]])
def test_backtest_reports_effective_and_rejected_policies(make_tables, store, usable):
    policies = [{"policy_id": 1, "target_seconds": 0.0}, *usable]
    tables = make_tables(link_policies=policies, link_probes=[make_probe(1, 0)])
    states_df = run_backtest(tables, store.step(0))
    assert values(states_df, "policy_id", "effective_size") == [(2, 1)] * len(usable)
    expected_policies = [{"policy_id": 2, **asdict(Policy(max_size=2))}] * len(usable)
    assert collect_rows(store.latest("policies_as_used")) == expected_policies
    rejected = values(store.latest("rejected_policies"), "policy_id", "reason")
    assert rejected == [(1, "target_seconds must be positive")]
