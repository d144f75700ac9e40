"""Test what jobs shuffle and write when their tables are too large to broadcast."""

import re
from datetime import datetime
from hashlib import shake_128
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from logferry import Quota, Status, Store, Tables
from logferry.operators import wire
from logferry.operators.joins import BROADCAST_BYTES_SETTING
from logferry.plans import maintenance, senders, state
from logferry.plans.daily import STEPS_PER_DAY, run_daily
from logferry.plans.round_trip import run_round_trip
from logferry.sources.store import Step
from tests.building import (
    NOW,
    code_id,
    make_delivery,
    make_guid,
    record,
    collect_statuses,
    values,
    write_tables,
)


def make_oversized_record(number: int, *status: Status, **fields) -> dict:
    """Build a synthetic record whose payload alone exceeds the broadcast threshold."""
    return record(
        number, *status, payload=shake_128(bytes(number)).hexdigest(20_000), **fields
    )


@pytest.fixture
def large(spark):
    """Return a session whose broadcast threshold fits a few numbers but no oversized record."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_BYTES_SETTING, "10000")
    return session


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of the latest write to each table."""
    plans, original_write = {}, Step.write

    def explain_and_write(step, table, df, *args):
        plan = df._sc._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        plans[table.split("/")[0]] = plan
        return original_write(step, table, df, *args)

    monkeypatch.setattr(Step, "write", explain_and_write)
    return plans


@pytest.fixture
def shuffles_of(plans):
    """Return a function that counts the shuffles of a column in a table's latest write."""
    return lambda table, column: len(
        re.findall(rf"\) Exchange\nInput.*\b{column}#", plans[table])
    )


def count_change_log_scans(plan: str) -> int:
    """Count the scans in a plan that read full change records, including the payload."""
    return len(re.findall(r"ReadSchema: .*\bpayload:", plan))


def apply_status_changes(step: Step, new_statuses: dict[int, Status | None]) -> None:
    values_sql = ", ".join(
        f"('{make_guid(n)}', '{code_id(s) if s else ''}')"
        for n, s in new_statuses.items()
    )
    query = f"SELECT col1 AS record_id, nullif(col2, '') AS status_id FROM VALUES {values_sql}"
    state.write_status_changes(step, step.store.spark.sql(query))


def test_batch_bodies_are_delivered_compressed_without_shuffle(
    large, tmp_path, shuffles_of
):
    log = [make_oversized_record(n, company=n) for n in (1, 2)]
    tables = Tables.from_folder(large, write_tables(tmp_path, change_log=log))
    outbox, landing, central = (Store(large, str(tmp_path / name)) for name in "abc")
    senders.send_backlog(tables, outbox.step(0), landing, "site", NOW)
    inserted_df = senders.process_sender_requests(tables, central.step(0), landing, NOW)

    assert values(inserted_df, "batch_id", "payload") == [
        (n, log[n]["payload"]) for n in (0, 1)
    ]
    assert (
        shuffles_of("change_batches", "body")
        == shuffles_of("received_changes", "body")
        == 0
    )
    file_metadata = [
        pq.read_metadata(urlparse(uri).path) for uri in inserted_df.inputFiles()
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


def test_deduplicates_deliveries_too_large_to_broadcast(large, tmp_path):
    first, second, third = (
        make_delivery(n, [make_oversized_record(n)]) for n in (1, 2, 3)
    )
    deliveries = [
        first,
        second,
        second,
        third,
        third | {"batch_id": 1},
        *[make_delivery(4, None)] * 2,
    ]
    tables = Tables.from_folder(
        large, write_tables(tmp_path, change_batches=deliveries)
    )
    processed_df = wire.with_body_hash(tables.change_batches.filter("batch_id = 3"))
    new_batches = values(
        wire.deduplicate_batches(tables.change_batches, processed_df),
        "batch_id",
        "body",
    )
    assert new_batches == [
        (1, first["body"]),
        (1, third["body"]),
        (2, second["body"]),
        (4, None),
    ]


def test_log_rewrite_shuffles_payload_once_for_all_steps(large, tmp_path, shuffles_of):
    large.conf.set(BROADCAST_BYTES_SETTING, "0")
    folder = write_tables(tmp_path, change_log=[record(n) for n in (1, 2, 3, 4)])
    tables = Tables.from_folder(large, folder)
    store = Store(large, f"{folder}/store")
    apply_status_changes(store.step(0), {1: Status.CLAIMED, 2: Status.SENT, 3: None})
    maintenance.requeue_lost(tables, store.step(1))

    assert collect_statuses(store.latest("change_log")) == {1: 1, 2: 2, 3: None, 4: 1}
    assert shuffles_of("change_log", "payload") == 1


def test_round_trip_after_archiving_does_not_shuffle_bodies_or_archived_payloads(
    large, tmp_path, shuffles_of
):
    log = [
        make_oversized_record(1, Status.SENT, created_at=datetime(2020, 1, 1)),
        make_oversized_record(2),
    ]
    folder = write_tables(tmp_path, change_log=log)
    tables = Tables.from_folder(large, folder)
    store = Store(large, f"{folder}/store")
    maintenance.archive_settled_records(tables, store.step(0), NOW)
    run_round_trip(tables, store.step(1), Quota(), NOW)

    assert collect_statuses(store.latest("change_log")) == {2: Status.SENT}
    assert (
        shuffles_of("change_log", "payload")
        == shuffles_of("received_changes", "body")
        == 0
    )


def test_load_by_status_uses_one_join_with_many_changes(large, tmp_path, shuffles_of):
    large.conf.set(BROADCAST_BYTES_SETTING, "0")
    log = [
        *map(record, (1, 2, 3, 4)),
        record(5, None),
        *(record(n, Status.SENT) for n in (6, 7)),
    ]
    folder = write_tables(tmp_path, change_log=log)
    tables = Tables.from_folder(large, folder)
    store = Store(large, f"{folder}/store")
    apply_status_changes(
        store.step(0), {2: Status.CLAIMED, 3: Status.CLAIMED, 6: Status.READY}
    )
    apply_status_changes(
        store.step(1), {3: Status.READY, 4: None, 5: Status.READY, 6: Status.CLAIMED}
    )
    ready_df = store.step(2).write(
        "ready", state.load_records_by_status(tables, store, Status.READY)
    )

    assert collect_statuses(ready_df) == dict.fromkeys([1, 3, 5], Status.READY)
    assert shuffles_of("ready", "payload") == 1


def test_load_by_status_uses_one_scan_with_few_changes(make_tables, store, plans):
    null_id_records = [
        record(n, s, record_id=None)
        for n, s in ((7, Status.CLAIMED), (8, Status.READY))
    ]
    claimed_records = [record(n, Status.CLAIMED) for n in (3, 4, 5)]
    log = [
        record(1),
        record(1),
        record(2),
        *claimed_records,
        record(6, None),
        *null_id_records,
    ]
    tables = make_tables(change_log=log)
    apply_status_changes(
        store.step(0),
        dict.fromkeys([1, 6, 9], Status.CLAIMED) | {3: Status.SENT, 4: None},
    )
    for status, expected in ((Status.CLAIMED, [1, 1, 5, 6, 7]), (Status.READY, [2, 8])):
        result_df = store.step(1).write(
            status.name, state.load_records_by_status(tables, store, status)
        )
        assert values(result_df, "origin_seq", "status_id") == [
            (n, code_id(status)) for n in expected
        ]
        assert count_change_log_scans(plans[status.name]) == 1
    assert f"EqualTo(status_id,{code_id(Status.READY)})" in plans["READY"]


def test_load_by_status_excludes_transitioned_records_without_broadcast(
    large, tmp_path
):
    large.conf.set(BROADCAST_BYTES_SETTING, "0")
    log = [*map(record, (1, 1, 2, 3, 3)), record(4, record_id=None), record(5, None)]
    folder = write_tables(tmp_path, change_log=log)
    tables = Tables.from_folder(large, folder)
    store = Store(large, f"{folder}/store")
    apply_status_changes(store.step(0), {1: Status.CLAIMED, 2: None, 5: Status.CLAIMED})

    assert values(
        state.load_records_by_status(tables, store, Status.READY), "origin_seq"
    ) == [3, 3, 4]
    assert state.load_records_by_status(tables, store, Status.SENT).isEmpty()


def test_daily_round_trip_starts_from_materialized_live_log(make_tables, store, plans):
    log = [
        record(1, Status.SENT, created_at=datetime(2020, 1, 1)),
        record(2, Status.CLAIMED),
    ]
    run_daily(make_tables(change_log=log), store.step(0), NOW)
    next_day_tables = make_tables(change_log=[*log, record(3)])
    run_daily(next_day_tables, store.step(STEPS_PER_DAY), NOW)

    expected = dict.fromkeys([2, 3], Status.SENT)
    assert collect_statuses(store.latest("change_log")) == expected
    assert collect_statuses(state.load_current_log(next_day_tables, store)) == expected
    assert "status_changes" not in plans["change_bodies"]
    assert "archive_day" not in plans["change_log"] + plans["applied_answers"]


@pytest.mark.parametrize(
    ("limit", "old_id", "left"),
    [
        ("1000000", make_guid(1), [2, 3]),
        ("1000000", make_guid(2), [3]),
        ("1000000", None, [1, 2, 3]),
        ("0", make_guid(1), [2, 3]),
        ("0", make_guid(2), [3]),
        ("0", None, [2, 3]),
    ],
)
def test_archived_records_are_removed_from_log_by_id(
    large, tmp_path, limit, old_id, left
):
    large.conf.set(BROADCAST_BYTES_SETTING, limit)
    old_record = record(
        1, Status.SENT, created_at=datetime(2020, 1, 1), record_id=old_id
    )
    folder = write_tables(tmp_path, change_log=[old_record, record(2), record(3, None)])
    tables = Tables.from_folder(large, folder)
    store = Store(large, f"{folder}/store")
    archive_df, live_df = maintenance.archive_settled_records(
        tables, store.step(0), NOW
    )
    post_archive_tables = state.with_post_archive_log(
        tables, store.step(0), archive_df, live_df
    )

    assert (post_archive_tables.as_of_step == 0) == (old_id == make_guid(1))
    for base_tables in (tables, post_archive_tables):
        assert values(state.load_current_log(base_tables, store), "origin_seq") == left


@pytest.mark.parametrize("old_id", [make_guid(1), make_guid(2)])
def test_previously_archived_id_does_not_exclude_ready_record(
    make_tables, store, old_id
):
    old_record = record(
        1, Status.SENT, created_at=datetime(2020, 1, 1), record_id=old_id
    )
    tables = make_tables(change_log=[old_record, record(2)])
    next_step = store.step(1)
    maintenance.archive_settled_records(tables, store.step(0), NOW)
    post_archive_tables = state.with_post_archive_log(
        tables, next_step, *maintenance.archive_settled_records(tables, next_step, NOW)
    )

    assert (post_archive_tables.as_of_step == 1) == (old_id == make_guid(1))
    assert values(
        state.load_records_by_status(post_archive_tables, store, Status.READY),
        "origin_seq",
    ) == [2]
