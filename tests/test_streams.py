"""Streaming-specific tests: duplicates across micro-batches, late data, failures and restarts."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from logferry import RunStatus, Status, Tables
from logferry.plans.state import load_current_inbox, load_current_log
from logferry.queries.streams import stream_adaptive_sync, stream_export
from logferry.schema import BUSINESS_KEY
from logferry.streaming import links, monitors, replication
from logferry.streaming.runner import keep_running, read_file_stream, start_step_stream
from logferry.streaming.service import start_service
from tests import naive
from tests.building import (
    get_branch_id,
    code_id,
    make_delivery,
    make_guid,
    make_inbox_record,
    land,
    make_message,
    at_minute,
    make_probe,
    record,
    collect_rows,
    collect_statuses,
    make_transmission,
    values,
    write_tables,
)


@pytest.fixture
def arrive(spark, store, tmp_path):
    """Return a function that appends rows to each source and runs a stream until it catches up.

    The stream resumes from its checkpoint on each call.
    """

    def run_stream(start_query, **rows_by_source: list[dict]) -> None:
        folders = {
            name: land(tmp_path / name, name, rows)
            for name, rows in rows_by_source.items()
        }
        start_query(
            *(read_file_stream(spark, *source) for source in folders.items()), store
        ).awaitTermination()

    return run_stream


def test_export_drains_each_micro_batch_independently(sliced, awkward_folder):
    tables = Tables.from_folder(sliced, awkward_folder)
    ready_rows = [
        row
        for row in collect_rows(tables.change_log)
        if row["status_id"] == code_id(Status.READY)
    ]
    claims = collect_rows(stream_export(sliced, awkward_folder))
    micro_batch_by_record = {row["record_id"]: row["arrival_no"] for row in claims}
    assert len(micro_batch_by_record) == len(claims) and set(
        micro_batch_by_record.values()
    ) == {0, 1}

    expected = {}
    for micro_batch_id in (0, 1):
        micro_batch = [
            row
            for row in ready_rows
            if micro_batch_by_record.get(row["record_id"], 0) == micro_batch_id
        ]
        expected |= naive.drain(micro_batch, collect_rows(tables.branches))
    assert {
        row["record_id"]: (row["batch_no"], row["next_code"]) for row in claims
    } == expected


def test_export_is_exactly_once_despite_restart_and_duplicate(
    make_tables, store, arrive, stop_at
):
    start_query = partial(replication.start_export, tables=make_tables())
    with stop_at("status_changes"):
        arrive(start_query, change_log=[record(2)])
    arrive(start_query, change_log=[record(1), record(2)])
    assert values(store.appended("change_bodies"), "manifest.record_id") == [
        [make_guid(1)],
        [make_guid(2)],
    ]
    assert collect_statuses(store.appended("status_changes")) == {1: 9, 2: 9}


def test_import_deduplicates_redelivery_after_restart(
    make_tables, store, arrive, stop_at
):
    tables = make_tables()
    start_query = partial(replication.start_import, tables=tables)
    first_delivery = make_delivery(1, [record(1)])
    with stop_at("import_results"):
        arrive(
            start_query,
            change_batches=[first_delivery, make_delivery(2, "made-up noise")],
        )
    arrive(
        start_query,
        change_batches=[
            first_delivery,
            make_delivery(3, [record(1, payload="edited"), record(2)]),
        ],
    )
    assert values(load_current_inbox(tables, store), "payload") == [
        "payload 1",
        "payload 2",
    ]
    assert values(store.appended("import_results"), "batch_id") == [1, 2, 3]
    assert (
        store.appended("run_log").count(),
        store.appended("record_audit").count(),
    ) == (2, 3)


def test_handshake_reads_current_inbox_in_each_micro_batch(
    spark, store, arrive, tmp_path
):
    folder = write_tables(tmp_path, change_log=[record(1, Status.CLAIMED)])
    tables = Tables.from_folder(spark, folder)
    start_query = partial(replication.start_handshake, tables=tables)
    first_request, second_request = (
        make_message(n, "question", [(make_guid(1), None)]) for n in (2, 1)
    )

    arrive(start_query, ack_batches=[first_request])
    assert collect_statuses(load_current_log(tables, store)) == {1: Status.TO_PROCESS}
    land(tmp_path / "inbox.parquet", "inbox", [make_inbox_record(1)])
    arrive(start_query, ack_batches=[first_request, second_request])
    assert collect_statuses(load_current_log(tables, store)) == {1: Status.SENT}
    assert values(store.appended("answer_bodies"), "batch_id") == [1, 2]


def test_out_of_order_response_does_not_overwrite_newer_status(
    make_tables, store, arrive
):
    tables = make_tables(change_log=[record(n, Status.CLAIMED) for n in (1, 2, 3)])
    start_query = partial(replication.start_apply_answers, tables=tables)
    arrive(
        start_query,
        ack_batches=[
            make_message(
                9, "answer", [(make_guid(1), None), (make_guid(2), Status.CLAIMED)]
            )
        ],
    )
    arrive(
        start_query,
        ack_batches=[
            make_message(8, "answer", [(make_guid(n), Status.SENT) for n in (1, 2, 3)])
        ],
    )
    assert collect_statuses(load_current_log(tables, store)) == {
        1: None,
        2: Status.CLAIMED,
        3: Status.SENT,
    }


def test_late_update_does_not_overwrite_tombstone(make_tables, store, arrive, stop_at):
    start_query = partial(replication.start_current_rows, tables=make_tables())
    with stop_at("current_rows"):
        arrive(
            start_query,
            inbox=[
                make_inbox_record(5, primary_key="a", is_delete=True),
                make_inbox_record(1, primary_key="b"),
            ],
        )
    arrive(
        start_query,
        inbox=[
            make_inbox_record(4, primary_key="a"),
            make_inbox_record(2, primary_key="b"),
        ],
    )
    current_df = store.merged("current_rows", BUSINESS_KEY)
    assert values(current_df, "row_key", "origin_seq", "deleted") == [
        ("a", 5, True),
        ("b", 2, False),
    ]
    assert not Path(store.root, "checkpoint", "state").exists()


def test_run_health_counts_are_correct_after_post_commit_failure(
    make_tables, store, arrive, monkeypatch
):
    def make_run(run_number: int, status: RunStatus) -> dict:
        ids = {
            "run_id": make_guid(run_number),
            "interface_id": make_guid(1, "e"),
            "branch_id": get_branch_id(2),
        }
        return ids | {
            "run_status_id": code_id(status),
            "created_at": at_minute(run_number),
        }

    def inject_failure(*_) -> None:
        raise RuntimeError("stopped on purpose")

    start_query = partial(monitors.start_run_health, tables=make_tables())
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("logferry.sources.store.Step.snapshot_if_due", inject_failure)
        arrive(
            start_query,
            run_log=[make_run(59, RunStatus.FAILED), make_run(60, RunStatus.NO_DATA)],
        )
    arrive(start_query, run_log=[make_run(0, RunStatus.SUCCESS)])

    columns = ("hour_start", "n_runs", "failure_rate")
    assert values(store.latest("run_health"), *columns) == [(at_minute(0), 2, 0.5)]
    health_df = store.merged("run_health", monitors.HEALTH_KEY)
    assert values(health_df, *columns) == [
        (at_minute(0), 2, 0.5),
        (at_minute(60), 1, None),
    ]


def test_duplicate_and_late_telemetry_is_skipped_and_counted(store, arrive, stop_at):
    start_query = links.start_link_states
    with stop_at("link_updates"):
        arrive(
            start_query,
            link_probes=[make_probe(1, 5), make_probe(1, 5), make_probe(2, 1)],
            link_transmissions=[],
        )
    arrive(
        start_query,
        link_probes=[make_probe(1, 4, None), make_probe(1, 5)],
        link_transmissions=[make_transmission(1, 5, 1.0, 20, 20)],
    )
    columns = ("step", "link_id", "effective_size", "n_skipped")
    updates = values(store.appended("link_updates"), *columns)
    assert updates == [(0, 1, 20, 1), (0, 2, 20, 0), (1, 1, 26, 2)]
    assert values(store.latest("link_states"), "link_id", "effective_size") == [
        (1, 26),
        (2, 20),
    ]


def test_failure_streak_persists_across_micro_batches(store, arrive, stop_at):
    failed_probes = [make_probe(1, seq, None) for seq in range(4)]
    arrive(links.start_link_alerts, link_probes=failed_probes[:2])
    with stop_at("link_streaks"):
        arrive(links.start_link_alerts, link_probes=failed_probes[1:])
    arrive(links.start_link_alerts, link_probes=[make_probe(2, 0)])
    arrive(links.start_link_alerts, link_probes=[make_probe(1, 7), make_probe(1, 8)])
    alerts = values(store.appended("link_alerts"), "seq", "alert", "n_failed")
    assert alerts == [(2, "down", 3), (7, "up", 4)]


def test_delivery_monitor_updates_outcome_as_imports_arrive(
    spark, make_tables, store, tmp_path
):
    def write_audit_row(minute: int, status: Status) -> str:
        row = {
            "audit_id": make_guid(minute),
            "record_id": make_guid(1),
            "status_id": code_id(status),
        }
        return land(
            tmp_path / "audit",
            "record_audit",
            [row | {"created_at": at_minute(minute)}],
        )

    def await_outcomes() -> list[str]:
        query.processAllAvailable()
        return values(store.merged("delivery_outcomes", ["audit_id"]), "outcome")

    audit_stream = read_file_stream(
        spark, "record_audit", write_audit_row(0, Status.READY)
    )
    query = monitors.start_delivery_watch(
        audit_stream, store, make_tables(), every="1 second"
    )
    try:
        assert await_outcomes() == ["missing"]
        write_audit_row(11, Status.TO_PROCESS)
        assert await_outcomes() == ["late"]
        write_audit_row(10, Status.TO_PROCESS)
        assert await_outcomes() == ["on_time"]
    finally:
        query.stop()


def test_service_adapts_batch_size_to_link_state_across_cycles(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        change_log=[
            record(100 * c + n, company=c) for c in (1, 2, 3) for n in range(60)
        ]
        + [record(1, Status.CLAIMED)],
        link_probes=[
            make_probe(1, 1),
            make_probe(1, 2),
            make_probe(2, 1, None),
            make_probe(2, 2),
        ],
        link_transmissions=[make_transmission(1, 2, 1.0, 20, 20)],
    )
    cycles_df = stream_adaptive_sync(spark, folder)
    columns = (
        "cycle_no",
        "company_id",
        "batch_size",
        "n_imported",
        "n_confirmed",
        "n_missing",
    )
    assert values(cycles_df, *columns) == [
        (0, 1, 20, 20, 19, 1),
        (0, 2, 0, 0, 0, 0),
        (1, 1, 26, 26, 26, 0),
        (1, 2, 20, 20, 20, 0),
        (2, 1, 26, 14, 15, 0),
        (2, 2, 20, 20, 20, 0),
        (3, 2, 20, 20, 20, 0),
    ]


def test_service_runs_on_trigger_interval_and_resumes_failed_cycle(
    spark, make_tables, store, tmp_path, stop_at
):
    tables = make_tables(change_log=[record(n) for n in range(50)])
    rows_by_source = {"link_probes": [make_probe(1, 1)], "link_transmissions": []}
    streams = [
        read_file_stream(spark, name, land(tmp_path / name, name, rows))
        for name, rows in rows_by_source.items()
    ]
    start_query = partial(
        start_service, *streams, store, tables, every="1 second", handshake_ticks=2
    )
    with stop_at("received_changes"):
        start_query().awaitTermination()
    query = start_query()
    try:
        while not store.step(2).wrote("cycles"):
            assert not query.awaitTermination(1)
    finally:
        query.stop()
    cycles_df = store.step(3).past.appended("cycles")
    cycle_counts = values(cycles_df, "step", "n_shipped", "n_imported", "n_confirmed")
    assert cycle_counts == [(0, 20, 20, 20), (1, 20, 20, 0), (2, 10, 10, 20)]


@pytest.mark.parametrize("n_failures", [2, 3])
def test_failing_stream_is_retried_up_to_retry_limit(
    spark, store, tmp_path, n_failures
):
    attempts = []

    def flaky_handler(batch_df, step) -> None:
        attempts.append(step.number)
        if len(attempts) <= n_failures:
            raise RuntimeError("stopped on purpose")

    landing_folder = land(tmp_path / "landing", "link_probes", [make_probe(1, 0)])
    probe_stream = read_file_stream(spark, "link_probes", landing_folder)
    run_with_retries = partial(
        keep_running,
        lambda: start_step_stream(probe_stream, store, flaky_handler),
        delays=[0, 0],
    )
    if n_failures > 2:
        pytest.raises(StreamingQueryException, run_with_retries)
    else:
        run_with_retries()
    assert attempts == [0, 0, 0]
