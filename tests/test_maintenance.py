from datetime import date, datetime, timedelta

from logferry import Status
from logferry.functions.ids import NIL_GUID
from logferry.plans import maintenance
from logferry.sources.catalog import get_first_label
from tests.building import (
    CATALOG,
    NOW,
    code_id,
    make_delivery,
    make_inbox_record,
    record,
    collect_rows,
    collect_statuses,
    values,
)


def test_seed_catalog_inserts_only_missing_codes_and_is_idempotent(make_tables, store):
    existing_entries = [
        entry for entry in CATALOG if entry["code_id"] != code_id(Status.CLAIMED)
    ]
    tables = make_tables(code_catalog=existing_entries)
    seed_labels = {9: "Mark Sent", 8: "Renamed"}
    first_df, second_df = (
        maintenance.seed_catalog(tables, store.step(n), seed_labels) for n in range(2)
    )

    entries_df = first_df.filter("code >= 8").withColumn("label", get_first_label("en"))
    assert values(entries_df, "code", "label", "added") == [
        (8, "PROCESS_ERROR", False),
        (9, "Mark Sent", True),
    ]
    assert len({NIL_GUID, *values(first_df, "code_id")}) == len(CATALOG) + 1
    assert values(second_df, "code_id", "labels") == values(
        first_df, "code_id", "labels"
    )
    assert not any(values(second_df, "added"))


def test_requeue_affects_only_lost_records_and_is_idempotent(make_tables, store):
    log = [record(n, Status.CLAIMED) for n in (1, 2, 3)] + [
        record(4, Status.TO_PROCESS)
    ]
    deliveries = [
        make_delivery(1, [record(2)]),
        make_delivery(2, [record(3, origin_seq="not a number")]),
    ]
    tables = make_tables(
        change_log=log, inbox=[make_inbox_record(1)], change_batches=deliveries
    )
    for step_number in range(2):
        maintenance.requeue_lost(tables, store.step(step_number))
        assert collect_statuses(store.latest("change_log")) == {1: 9, 2: 9, 3: 1, 4: 1}
    assert store.latest("status_changes").isEmpty()


def test_archive_splits_log_without_data_loss_or_duplicates(
    make_tables, store, stop_at
):
    cutoff = datetime(2024, 1, 2)
    before_cutoff = cutoff - timedelta(microseconds=1)
    log = [
        record(1, Status.SENT, created_at=before_cutoff),
        record(2, Status.SENT, created_at=cutoff),
        record(3, Status.SENT, created_at=None),
        record(4, None, created_at=before_cutoff),
    ]
    tables = make_tables(change_log=log)
    with stop_at("archive"):
        maintenance.archive_settled_records(tables, store.step(0), NOW)
    assert store.latest("change_log") is None

    archived_df, active_df = maintenance.archive_settled_records(
        tables, store.step(0), NOW
    )
    assert collect_rows(archived_df) == [log[0] | {"archive_day": date(2024, 1, 1)}]
    assert "/archive_day=2024-01-01/" in archived_df.inputFiles()[0]
    assert collect_rows(active_df.orderBy("record_id")) == log[1:]
    for step_number in (1, 2):
        assert maintenance.archive_settled_records(
            tables, store.step(step_number), NOW
        )[0].isEmpty()


def test_merge_received_records_is_idempotent(make_tables, store, stop_at):
    inbox = [
        make_inbox_record(1, Status.PROCESSED, primary_key="a"),
        make_inbox_record(2, primary_key="a ", is_delete=True),
        make_inbox_record(3, primary_key="b"),
        make_inbox_record(4, Status.SYNCHRONIZED, primary_key="b"),
        make_inbox_record(5, primary_key="c"),
        make_inbox_record(6, primary_key=" "),
        make_inbox_record(7, origin_seq=None),
        make_inbox_record(8, company=99),
    ]
    tables = make_tables(inbox=inbox)
    with stop_at("unmergeable_records"):
        maintenance.merge_received_records(tables, store.step(0))
    first_df, second_df = (
        maintenance.merge_received_records(tables, store.step(n)) for n in range(2)
    )

    assert values(first_df, "origin_seq", "deleted", "action") == [
        (2, True, "updated"),
        (4, False, "kept"),
        (5, False, "inserted"),
    ]
    assert values(second_df, "origin_seq", "action") == [
        (2, "kept"),
        (4, "kept"),
        (5, "kept"),
    ]
    assert list(collect_statuses(store.latest("unmergeable_records"))) == [6, 7, 8]
