import json
from datetime import date

import pytest

from logferry import Status, Store, Tables
from logferry.cli import main
from logferry.plans.state import load_current_tables
from logferry.reports import backlog
from tests.building import (
    at_minute,
    make_probe,
    record,
    collect_statuses,
    values,
    write_tables,
)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    return write_tables(
        tmp_path / "tables",
        change_log=[record(1), record(2), record(3), record(4, company=2)],
        link_probes=[make_probe(1, seq, None) for seq in range(3)] + [make_probe(2, 0)],
    )


def test_round_trip_with_separate_sender_and_receiver_stores(spark, folder, tmp_path):
    sender, receiver = (
        Store(spark, str(tmp_path / side)) for side in ("sender", "receiver")
    )
    receiver_landing = tmp_path / "up"
    sender_landing = tmp_path / "down"

    def run_cli(store: Store, step: int, command: str, *options: object) -> None:
        table_args = [] if command == "deliver" else ["--tables", folder]
        main(
            [
                command,
                "--store",
                store.root,
                "--step",
                str(step),
                *table_args,
                *map(str, options),
            ]
        )

    run_cli(sender, 0, "export", "--batch-size", 2, "--company", 1)
    run_cli(sender, 0, "deliver", "--landing", receiver_landing, "--after", 70)
    run_cli(sender, 1, "export", "--company", 2)  # This export is never delivered.
    run_cli(receiver, 0, "import", "--landing", receiver_landing / "change_batches")
    run_cli(sender, 2, "ask")
    run_cli(sender, 2, "deliver", "--landing", receiver_landing)
    run_cli(
        receiver, 1, "answer", "--landing", receiver_landing / "ack_batches", "--resend"
    )
    run_cli(receiver, 1, "deliver", "--landing", sender_landing)
    run_cli(sender, 3, "apply", "--landing", sender_landing / "ack_batches")

    assert collect_statuses(sender.latest("status_changes")) == {
        1: 2,
        2: 2,
        4: Status.READY,
    }
    assert collect_statuses(receiver.appended("inbox").filter("batch_id > 70")) == {
        1: 5,
        2: 5,
    }


def test_loads_controller_policy_from_file(folder, store, tmp_path):
    policy_path = tmp_path / "policy.json"
    policy_path.write_text(json.dumps({"max_size": 14}))
    common_args = ["--tables", folder, "--store", store.root, "--step", "0"]
    main(["link-states", *common_args, "--policy", str(policy_path)])
    assert values(store.latest("link_states"), "link_id", "effective_size") == [
        (1, 0),
        (2, 7),
    ]


def test_rejects_step_number_used_by_another_job(folder, store):
    common_args = ["--tables", folder, "--store", store.root, "--step", "0"]
    main(["seed", *common_args])
    main(["seed", *common_args])
    with pytest.raises(ValueError, match="another job"):
        main(["requeue", *common_args])


def test_stream_processes_available_data_then_stops(folder, store):
    landing_path = f"{folder}/link_probes.parquet"
    main(["stream-link-alerts", "--store", store.root, "--landing", landing_path])
    assert values(store.appended("link_alerts"), "link_id", "alert") == [(1, "down")]


def test_query_writes_result_to_output_path(spark, folder, tmp_path):
    output_path = str(tmp_path / "out")
    main(["query", "--name", "backlog_aging", "--tables", folder, "--out", output_path])
    assert values(spark.read.parquet(output_path), "company_id", "n_ready") == [
        (1, 3),
        (2, 1),
        (3, 0),
    ]


def test_query_date_range_is_relative_to_now(spark, folder, tmp_path):
    output_path = str(tmp_path / "out")
    period_args = ["--now", "2025-03-02T08:00", "--days", "2"]
    main(
        [
            "query",
            "--name",
            "backlog_history_daily",
            "--tables",
            folder,
            *period_args,
            "--out",
            output_path,
        ]
    )
    assert set(values(spark.read.parquet(output_path), "day")) == {
        date(2025, 2, 28),
        date(2025, 3, 1),
    }


def test_query_reflects_current_store_state(spark, folder, store, tmp_path):
    output_path = str(tmp_path / "out")
    common_args = ["--tables", folder, "--store", store.root]
    main(["export", *common_args, "--step", "0", "--batch-size", "2"])
    main(
        [
            "query",
            "--name",
            "backlog_aging",
            *common_args,
            "--now",
            "2024-01-10T00:10",
            "--out",
            output_path,
        ]
    )
    expected_df = backlog.compute_backlog_aging(
        load_current_tables(Tables.of(spark, folder), store), at_minute(10)
    )
    assert values(spark.read.parquet(output_path), "company_id", "*") == values(
        expected_df, "company_id", "*"
    )
    assert values(expected_df, "company_id", "n_ready") == [(1, 1), (2, 0), (3, 0)]
