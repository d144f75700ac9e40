import pytest
from pyspark.sql import functions as F

from logferry import Quota, Status, Store, Tables
from logferry.operators import joins
from logferry.operators.handshake import reconcile_status
from logferry.operators.ordered import SLICE_ROWS_SETTING, OrderedGroups
from logferry.plans.round_trip import run_round_trip
from logferry.plans.state import load_current_inbox, load_current_log
from logferry.sources.catalog import Catalog
from tests.building import (
    NOW,
    make_inbox_record,
    record,
    collect_statuses,
    values,
    write_tables,
)


@pytest.fixture
def unbroadcast(spark):
    """Return a session with auto-broadcast disabled and a 10 KB skewed-partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


def test_join_dimension_salts_hot_key_when_too_large_to_broadcast(unbroadcast):
    unbroadcast.conf.set("spark.sql.adaptive.enabled", "false")
    unbroadcast.conf.set(joins.BROADCAST_BYTES_SETTING, "0")
    fact_df = unbroadcast.range(3000).selectExpr(
        "id", "if(id < 3, nullif(id, 0), 1) AS key"
    )
    dimension_df = unbroadcast.range(2).selectExpr("id AS key", "id + 10 AS value")
    joined_df = joins.join_dimension(
        fact_df, dimension_df, "key", salt_by="id", how="left"
    )
    assert values(joined_df, "value") == [None] * 2 + [11] * 2998
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < 1500
    )


def test_join_aggregate_uses_skew_join_for_hot_key(unbroadcast, capsys):
    df = unbroadcast.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) key"
    )
    joined_df = joins.join_aggregate(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 30_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_reconcile_status_spreads_hot_key_across_partitions(unbroadcast):
    unbroadcast.conf.set("spark.sql.adaptive.enabled", "false")
    unbroadcast.conf.set(joins.BROADCAST_BYTES_SETTING, "0")
    unbroadcast.conf.set(SLICE_ROWS_SETTING, "50")
    record_id_expr = "string(nullif(id % 3 * id, 1)) AS record_id"
    requests_df = unbroadcast.range(3000).selectExpr("id AS pos", record_id_expr)
    inbox_df = unbroadcast.range(1000).selectExpr(
        "string(id) AS record_id", "'held' AS status_id"
    )
    responses_df = reconcile_status(requests_df, inbox_df, Catalog([])).withColumn(
        "task", F.spark_partition_id()
    )
    rows = responses_df.collect()
    assert sorted(row.pos for row in rows) == list(range(3000))
    assert all(row.at_receiver == (int(row.record_id or 1000) < 1000) for row in rows)
    assert len({row.task for row in rows if row.record_id == "0"}) > 4


def test_split_by_keys_has_no_false_negatives_and_few_false_positives(unbroadcast):
    df = unbroadcast.range(200_000)
    keys_df = unbroadcast.range(100_000)
    candidates_df, unmatched_df = joins.split_by_keys(df, keys_df, "id")
    assert (
        100_000 <= candidates_df.count() < 100_100
        and candidates_df.count() + unmatched_df.count() == 200_000
    )
    assert unmatched_df.agg(F.min("id")).first()[0] >= 100_000


def test_head_with_large_limit_prunes_slices_before_window(unbroadcast, monkeypatch):
    unbroadcast.conf.set(SLICE_ROWS_SETTING, "1024")
    groups = OrderedGroups.of(
        unbroadcast.range(100_000).withColumn("g", F.lit(1)), ["g"], ["id"]
    )
    assert values(groups.head(5000, "place"), "id", "place") == [
        (n, n) for n in range(5000)
    ]
    # Force every rank to 1 so the output count equals the number of rows entering the window.
    monkeypatch.setattr(F, "row_number", lambda: F.min(F.lit(1)))
    assert 5000 <= groups.head(5000, "place").count() < 8000


def test_prefilter_applies_only_to_small_key_sets(unbroadcast):
    large_df = unbroadcast.range(joins.DEFAULT_BROADCAST_BYTES // 4)
    assert values(
        joins.prefilter_by_keys(large_df, unbroadcast.range(-1, 2), "id"), "id"
    ) == [0, 1]
    assert joins.prefilter_by_keys(large_df, large_df, "id") is large_df


def test_round_trip_with_prefiltered_inbox(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_BYTES_SETTING, "30000")
    inbox = [make_inbox_record(n, Status.PROCESSED) for n in range(2, 3000)]
    folder = write_tables(tmp_path, change_log=[record(1), record(2)], inbox=inbox)
    tables = Tables.from_folder(session, folder)
    store = Store(session, f"{folder}/store")
    for step_number in (0, 3):
        run_round_trip(tables, store.step(step_number), Quota(1), NOW, write_log=False)
    assert collect_statuses(load_current_log(tables, store)) == {
        1: Status.SENT,
        2: Status.PROCESSED,
    }
    assert len(collect_statuses(load_current_inbox(tables, store))) == 2999
