"""Batch size controller jobs, and the export and handshake cycles that use its quotas."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.codes import Status
from logferry.operators import links
from logferry.plans.export import run_export
from logferry.plans.handshake import exchange_handshake
from logferry.policy import DEPLOYED_POLICY, Policy
from logferry.sources.catalog import collect_settings
from logferry.sources.store import Step
from logferry.sources.tables import Tables


def load_telemetry(tables: Tables) -> DataFrame:
    return links.union_telemetry(tables.link_probes, tables.link_transmissions)


def update_link_states(
    step: Step, events: DataFrame, policy: Policy = DEPLOYED_POLICY
) -> DataFrame:
    """Apply newer telemetry to the latest stored states and write the result to `link_states`."""
    previous_states = step.past.latest("link_states")
    return step.write("link_states", links.link_states(events, policy, previous_states))


def run_adaptive_export(
    tables: Tables, step: Step, now: datetime, policy: Policy = DEPLOYED_POLICY
) -> DataFrame:
    """Export changes up to each company's link quota, skipping links that are down."""
    states = update_link_states(step, load_telemetry(tables), policy)
    return run_export(tables, step, links.build_adaptive_quota(states, policy), now)


def run_adaptive_handshake(
    tables: Tables,
    step: Step,
    policy: Policy = DEPLOYED_POLICY,
    missing_status: Status = Status.TO_PROCESS,
) -> DataFrame:
    """Confirm records up to each company's link quota and write the updated `change_log`."""
    states = update_link_states(step, load_telemetry(tables), policy)
    return exchange_handshake(
        tables, step, links.build_adaptive_quota(states, policy), missing_status
    )


def load_policies(tables: Tables, step: Step) -> dict[int, Policy]:
    """Return valid candidate policies by id. Writes `policies_as_used` and `rejected_policies`."""
    is_invalid = F.coalesce(F.col("target_seconds") <= 0, F.lit(False))
    policy_rows = collect_settings(
        tables.link_policies.filter(~is_invalid), "link_policies"
    )
    policies = {
        row.policy_id: Policy.from_settings(row.asDict()) for row in sorted(policy_rows)
    }
    step.write_all(
        {
            "policies_as_used": tables.spark.tvf.inline(
                links.policies_to_array(policies)
            ),
            "rejected_policies": tables.link_policies.filter(is_invalid).withColumn(
                "reason", F.lit("target_seconds must be positive")
            ),
        }
    )
    return policies


def run_backtest(tables: Tables, step: Step) -> DataFrame:
    """Replay each link's telemetry under every valid policy and return the final states."""
    return links.backtest_policies(load_telemetry(tables), load_policies(tables, step))
