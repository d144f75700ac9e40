from types import SimpleNamespace

import pytest

from logferry.sources import scratch
from logferry.sources import store as store_module
from tests.building import values


def test_step_does_not_overwrite_committed_table(spark, store):
    store.step(0).write("numbers", spark.range(2))
    assert values(store.step(0).write("numbers", spark.range(5)), "id") == [0, 1]


def test_uncommitted_write_is_not_visible(spark, store, stop_at):
    with stop_at("numbers"):
        store.step(0).write("numbers", spark.range(2))
    assert store.appended("numbers") is None
    assert values(store.step(0).write("numbers", spark.range(3)), "id") == [0, 1, 2]


def test_step_reads_state_only_from_earlier_steps(spark, store):
    for step_number in (2, 9, 10):
        store.step(step_number).write(
            "numbers", spark.range(step_number, step_number + 1)
        )
    assert values(store.step(10).past.appended("numbers"), "id") == [2, 9]
    assert values(store.latest("numbers"), "id") == [10]
    assert store.step(2).past.latest("numbers") is None


def test_upserts_are_consistent_before_and_after_snapshot(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "STEPS_PER_SNAPSHOT", 2)
    for step_number in range(5):
        updates_df = spark.range(step_number, step_number + 2).selectExpr(
            "id", f"{step_number} AS version"
        )
        store.step(step_number).upsert("rows", updates_df, ["id"])
        expected = [(n, min(n, step_number)) for n in range(step_number + 2)]
        assert values(store.merged("rows", ["id"]), "id", "version") == expected
    assert store.since_snapshot("rows") == ([3], [4])


def test_appended_steps_are_compacted_into_fewer_folders(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "STEPS_PER_SNAPSHOT", 3)
    for step_number in range(-1, 13):
        store.step(step_number).write(
            "numbers", spark.range(step_number, step_number + 1, numPartitions=1)
        )
        store.step(step_number).pack_if_due("numbers")
    appended_df = store.appended("numbers")
    assert values(appended_df, "id", "step") == [(n, n) for n in range(-1, 13)]
    assert len({file.rpartition("/")[0] for file in appended_df.inputFiles()}) == 4
    assert values(store.step(8).past.appended("numbers"), "id") == list(range(-1, 8))


def test_scratch_path_uses_configured_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.SHARED_FOLDER_SETTING, str(tmp_path))
    assert scratch.new_scratch_path(session, "job").startswith(f"{tmp_path}/job-")


def test_shared_folder_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
