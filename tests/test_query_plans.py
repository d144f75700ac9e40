"""Tests for physical plan properties that determine whether a query scales."""

import re

import pytest

from logferry import Status, Tables
from logferry.operators import joins, wire
from logferry.queries.lookup import discover_queries
from logferry.schema import RECORD_FIELDS
from tests.building import code_id


@pytest.fixture
def plan_of(spark, awkward_folder, capsys):
    """Return a function that gets a query's physical plan with size-based broadcasts disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(joins.BROADCAST_BYTES_SETTING, "0")

    def explain(query_name: str) -> str:
        discover_queries()[query_name](session, awkward_folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_status_filter_is_pushed_down_and_limit_precedes_shuffle(plan_of):
    plan = plan_of("oldest_ready")
    assert f"EqualTo(status_id,{code_id(Status.READY)})" in plan
    assert re.search(r"row_number\(\), 200, Partial", plan)
    assert "payload" not in plan


def test_claiming_compacting_and_encoding_share_one_shuffle(plan_of):
    shuffle_keys = re.findall(r"hashpartitioning\((\w+)#", plan_of("encode_batches"))
    assert sorted(shuffle_keys) == ["branch_id", "branch_id", "company_id"]


@pytest.mark.parametrize(
    "name",
    [
        "backlog_aging",
        "change_volume_daily",
        "compaction_savings",
        "conflicting_replays",
        "cross_branch_conflicts",
        "status_rollup",
    ],
)
def test_reports_do_not_shuffle_or_broadcast_payloads(plan_of, name):
    plan = plan_of(name)
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert exchange_inputs and not any(
        re.search(r"\b(payload|body)#", columns) for columns in exchange_inputs
    )
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_filter_and_explode_do_not_reparse_json_body(spark, awkward_folder, capsys):
    batches_df = Tables.from_folder(spark, awkward_folder).change_batches
    validated_df = wire.validate_batches(batches_df, RECORD_FIELDS)
    validated_df.explain()
    base_plan = capsys.readouterr().out
    wire.get_valid_elements(validated_df.filter("verdict = 'accepted'")).explain()
    assert (
        capsys.readouterr().out.count("from_json") == base_plan.count("from_json") > 0
    )
    assert "Exchange" not in base_plan
