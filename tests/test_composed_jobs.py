"""Test composite jobs against the SQL of their component jobs, run sequentially."""

import pytest

from logferry import Status, Store
from logferry.functions.ids import NIL_GUID
from logferry.plans import senders, state
from logferry.plans.repair import run_repair
from logferry.queries.definitions import load_sql_definitions
from tests.building import (
    NOW,
    make_guid,
    make_inbox_record,
    record,
    collect_statuses,
    values,
)
from tests.comparing import connect_duckdb

RECORD_STATUSES_SQL = (
    "(SELECT code, code_id FROM code_catalog WHERE kind = 'record_status')"
)


class DuckDBJobRunner:
    """Run jobs in DuckDB on a folder's tables, materializing results so they can be written back."""

    def __init__(self, folder: str) -> None:
        self.sql = connect_duckdb(folder).sql
        for name in ("change_log", "inbox"):
            self.sql(f"CREATE TABLE own_{name} AS FROM {name}")
            self.sql(f"DROP VIEW {name}")
            self.sql(f"ALTER TABLE own_{name} RENAME TO {name}")

    def run(self, query_name: str) -> None:
        self.sql(f"CREATE TABLE {query_name} AS {load_sql_definitions()[query_name]}")

    def set_status(self, result_table: str, status_id_sql: str) -> None:
        self.sql(
            f"UPDATE change_log SET status_id = r.new_id "
            f"FROM (SELECT record_id, {status_id_sql} AS new_id FROM {result_table}) r "
            f"WHERE r.record_id = change_log.record_id"
        )


def id_of(code: object) -> str:
    return f"(SELECT code_id FROM {RECORD_STATUSES_SQL} WHERE code = {code})"


@pytest.fixture
def folder(data_dir) -> str:
    return f"{data_dir}/sf0.01"


def test_senders_with_same_step_number_are_processed_sequentially(
    spark, make_tables, store, tmp_path
):
    landing = Store(spark, str(tmp_path / "landing"))
    central_tables = make_tables()
    for sender_number in (1, 2):
        sender_tables = make_tables(
            change_log=[record(sender_number, company=sender_number)]
        )
        sender_name = f"site/{sender_number}"
        outbox = Store(spark, str(tmp_path / sender_name))
        senders.send_backlog(sender_tables, outbox.step(0), landing, sender_name, NOW)
        senders.process_sender_requests(
            central_tables, store.step(2 * sender_number), landing, NOW
        )
        senders.collect_replies(sender_tables, outbox.step(2), landing, sender_name)
        assert collect_statuses(outbox.latest("change_log")) == {
            sender_number: Status.SENT
        }
        assert outbox.latest("received_answers").count() == 1
    assert collect_statuses(state.load_current_inbox(central_tables, store)) == {
        1: 5,
        2: 5,
    }
    assert len(set(values(store.appended("run_log"), "run_id"))) == 2


def test_only_unrepairable_records_remain_out_of_sync_after_repair(make_tables, store):
    log = [record(n, Status.SENT, primary_key=key) for n, key in enumerate("aabc", 1)]
    log += [record(5, primary_key="a"), record(6, Status.SENT, record_id=NIL_GUID)]
    inbox = [
        make_inbox_record(1, primary_key="a"),
        make_inbox_record(3, primary_key="mangled"),
        make_inbox_record(4, primary_key="c"),
    ]
    repairs_df = run_repair(
        make_tables(change_log=log, inbox=inbox), store.step(0), NOW
    )
    expected_outcomes = [
        (NIL_GUID, "no_id"),
        (make_guid(2), "repaired"),
        (make_guid(3), "blocked"),
    ]
    assert values(repairs_df, "record_id", "outcome") == expected_outcomes
    assert values(store.latest("still_behind"), "record_id") == [NIL_GUID, make_guid(3)]
