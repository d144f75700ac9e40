"""Tests for skew-handling operators that spread a large group or component across tasks."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logferry.operators import components, ordered, recurrence
from logferry.operators.ordered import SLICE_COLUMN, OrderedGroups
from logferry.operators.recurrence import Recurrence
from tests.building import collect_rows, values
from tests.naive import nulls_first_key


@pytest.fixture(scope="module")
def skewed(sliced) -> DataFrame:
    """Return two hot groups (one with a null key) and many small ones, with ties and nulls."""
    return sliced.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 200 END AS key",
        "nullif(pmod(hash(id), 5), 0) AS time",
        "id",
        "if(pmod(hash(id, 1), 60) = 0, pmod(hash(id, 2), 1000), NULL) AS value",
    )


@pytest.fixture(scope="module")
def groups(skewed) -> OrderedGroups:
    return OrderedGroups.of(skewed, ["key"], ["time", "id"])


@pytest.fixture(scope="module")
def queues(skewed) -> list[list[dict]]:
    rows_by_key = {}
    for row in sorted(collect_rows(skewed), key=nulls_first_key("time", "id")):
        rows_by_key.setdefault(row["key"], []).append(row)
    return list(rows_by_key.values())


@pytest.fixture
def count_passes(monkeypatch):
    """Return a function that records the purpose of each `materialize` call in a module."""

    def spy_on_materialize(module) -> list[str]:
        calls = []
        original_materialize = module.materialize

        def materialize_spy(df: DataFrame, purpose: str) -> DataFrame:
            calls.append(purpose)
            return original_materialize(df, purpose)

        monkeypatch.setattr(module, "materialize", materialize_spy)
        return calls

    return spy_on_materialize


def test_only_hot_groups_are_split_into_bounded_slices(groups):
    slices = values(groups.per_slice(F.count("*").alias("n")), "key", SLICE_COLUMN, "n")
    assert {key for key, slice_number, _ in slices if slice_number is not None} == {
        -1,
        None,
    }
    assert max(n for *_, n in slices) == 16


def test_slice_size_grows_when_max_cuts_is_reached(skewed, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_CUTS", 20)
    groups = OrderedGroups.of(skewed, ["key"], ["time", "id"])
    assert 4 < groups.per_slice(F.count("*")).dropna(subset=SLICE_COLUMN).count() <= 22
    assert values(groups.scan(n=ordered.position()).filter("key = -1"), "n") == list(
        range(1000)
    )


def test_scan_propagates_values_across_slices(groups, queues):
    value_col = F.col("value")
    scans = {
        "position": ordered.position(),
        "size": ordered.group_size(),
        "sum": ordered.sum_before(value_col),
        "max": ordered.max_before(value_col),
        "last": ordered.last_before(value_col),
        "first": ordered.first_after(value_col),
    }
    expected = []
    for group in queues:
        for i, row in enumerate(group):
            preceding, following = (
                [other["value"] for other in part if other["value"] is not None]
                for part in (group[:i], group[i + 1 :])
            )
            nearest = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
            running_aggs = (sum(preceding), max(preceding, default=None))
            expected.append((row["id"], i, len(group), *running_aggs, *nearest))
    assert values(groups.scan(**scans), "id", *scans) == sorted(expected)


@pytest.mark.parametrize("n", [1, 16, 17, 1500])
def test_head_returns_first_n_rows_per_group(groups, queues, n):
    expected = sorted(
        (row["id"], i) for group in queues for i, row in enumerate(group[:n])
    )
    assert values(groups.head(n, "at"), "id", "at") == expected


@pytest.mark.parametrize("reach", [3, 40])
def test_rolling_matches_native_window(groups, skewed, reach):
    def recent_ids(window):
        return {"recent": F.collect_list("id").over(window.rowsBetween(-reach, -1))}

    expected_df = skewed.withColumns(
        recent_ids(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert values(groups.rolling(reach, recent_ids), "id", "recent") == values(
        expected_df, "id", "recent"
    )


def test_recurrence_is_exact_when_state_depends_on_full_history(sliced):
    events_df = sliced.range(80).selectExpr("0 AS key", "id AS seq")
    history_df = Recurrence.over(events_df.union(events_df), ["key"], ["seq"]).history(
        F.struct(F.lit(1).cast("bigint").alias("x")),
        lambda state, event: F.struct(((state.x * 31 + event.seq) % 1009).alias("x")),
    )
    expected, x = [], 1
    for seq in range(80):
        x = (x * 31 + seq) % 1009
        expected.append((seq, x))
    assert values(history_df, "event.seq", "after.x") == expected


def test_recurrence_with_constant_state_converges_in_few_passes(sliced, count_passes):
    passes = count_passes(recurrence)
    events_df = sliced.range(5, 1000).selectExpr("0 AS key", "id AS seq")
    final_df = Recurrence.over(events_df, ["key"], ["seq"]).final(
        F.struct(F.lit(-1).cast("bigint").alias("first")),
        lambda state, event: F.when(state.first >= 0, state).otherwise(
            F.struct(event.seq.alias("first"))
        ),
    )
    assert values(final_df, "state.first", "last_event.seq") == [(5, 999)]
    assert passes.count("recurrence-trials") <= 3


def test_recurrence_with_cyclic_state_converges_in_fewer_passes_than_slices(
    sliced, count_passes
):
    passes = count_passes(recurrence)
    events_df = sliced.range(3200).selectExpr(
        "0 AS key", "id AS seq", "pmod(hash(id), 2) AS turn"
    )
    final_df = Recurrence.over(events_df, ["key"], ["seq"]).final(
        F.struct(F.lit(0).alias("phase")),
        lambda state, event: F.struct(((state.phase + event.turn) % 2).alias("phase")),
    )
    assert values(final_df, "state.phase", "n_events") == [
        (sum(values(events_df, "turn")) % 2, 3200)
    ]
    assert passes.count("recurrence-trials") <= 15


def test_connected_components_handles_long_chain_star_and_self_loop(
    spark, count_passes
):
    passes = count_passes(components)
    chain_df = spark.range(299).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(1000, 1200).selectExpr("id AS a", "1000 AS b")
    edges_df = chain_df.union(star_df).union(
        spark.range(2000, 2001).selectExpr("id", "id")
    )
    nodes_by_component = {}
    for node, component in values(
        components.connected_components(edges_df), "node", "component"
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(300)),
        list(range(1000, 1200)),
    ]
    assert passes.count("merges") < 20
