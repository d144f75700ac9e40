from logferry import Quota, Status, Store, Tables
from logferry.functions.ids import NIL_GUID
from logferry.plans.catch_up import run_catch_up
from logferry.plans.round_trip import run_round_trip
from logferry.plans.state import load_current_inbox, load_current_log
from logferry.queries.replication import sync_until_settled
from tests import naive
from tests.building import (
    NOW,
    make_guid,
    make_inbox_record,
    record,
    collect_rows,
    collect_statuses,
    values,
    write_tables,
)


def test_round_trip_resumed_after_failure_at_each_stage_matches_uninterrupted_run(
    spark, make_tables, store, stop_at, tmp_path
):
    log = [record(1, primary_key="a"), record(2, primary_key="a"), record(3, company=2)]
    log.append(record(4, Status.CLAIMED))
    tables = make_tables(change_log=log, inbox=[make_inbox_record(3, Status.PROCESSED)])
    baseline_store = Store(spark, str(tmp_path / "unbroken"))
    run_round_trip(tables, baseline_store.step(0), Quota(), NOW)
    for table in ("received_changes", "run_log", "answer_bodies", "change_log"):
        with stop_at(table):
            run_round_trip(tables, store.step(0), Quota(), NOW)
    run_round_trip(tables, store.step(0), Quota(), NOW)

    assert collect_statuses(store.latest("change_log")) == {1: 6, 2: 2, 3: 6, 4: 5}
    assert collect_statuses(load_current_inbox(tables, store)) == {2: 5, 3: 6}
    for table in ("change_log", "inbox", "run_log", "record_audit"):
        resumed, expected = (
            values(run_store.appended(table), "step", "*")
            for run_store in (store, baseline_store)
        )
        assert resumed == expected


def test_catch_up_matches_round_by_round_simulation(
    spark, awkward_folder, store, stop_at
):
    tables = Tables.from_folder(spark, awkward_folder)
    with stop_at("counts"):
        run_catch_up(tables, store.step(0))
    result_df = run_catch_up(tables, store.step(0))

    sender_statuses, receiver_statuses, claim_rounds = naive.simulate_until_converged(
        collect_rows(tables.change_log),
        collect_rows(tables.inbox),
        collect_rows(tables.branches),
    )
    assert values(store.latest("change_log"), "record_id", "status_id") == sorted(
        sender_statuses.items()
    )
    inbox_df = load_current_inbox(tables, store)
    assert values(inbox_df, "record_id", "status_id") == sorted(
        receiver_statuses.items()
    )
    claimed_df = result_df.dropna(subset="claim_round")
    assert values(claimed_df, "record_id", "claim_round") == sorted(
        claim_rounds.items()
    )


def test_catch_up_reports_round_counts_and_delivers_complete_records(
    make_tables, store
):
    log = [
        record(1, Status.CLAIMED),
        record(2, primary_key="a"),
        record(3, primary_key="a"),
    ]
    run_catch_up(
        make_tables(change_log=log, inbox=[make_inbox_record(9, batch_id=70)]),
        store.step(0),
    )

    report_df = store.latest("catch_up_rounds")
    counts = values(report_df, "round_no", "n_claimed", "n_shipped", "n_requeued")
    assert counts == [(1, 2, 1, 1), (2, 1, 1, 0), (3, 0, 0, 0)]
    first, second = collect_rows(store.latest("inbox").orderBy("batch_id"))
    assert 70 < first["batch_id"] < second["batch_id"]
    nil_fields = {"logical_branch_id": NIL_GUID, "replication_type": NIL_GUID}
    assert first == make_inbox_record(
        3, primary_key="a", batch_id=first["batch_id"], **nil_fields
    )
    assert second == make_inbox_record(1, batch_id=second["batch_id"], **nil_fields)


def test_catch_up_terminates_when_records_never_reach_terminal_status(spark, tmp_path):
    log = [
        record(0, record_id=NIL_GUID),
        record(1),
        record(2, Status.CLAIMED),
        record(3, Status.SENT),
    ]
    inbox = [make_inbox_record(1, Status.READY), make_inbox_record(2, Status.CLAIMED)]
    result_df = sync_until_settled(
        spark, write_tables(tmp_path, change_log=log, inbox=inbox)
    )
    assert values(result_df, *result_df.columns) == [
        (NIL_GUID, 9, 1, False),
        (make_guid(1), 1, 2, True),
        (make_guid(2), 9, None, True),
    ]
