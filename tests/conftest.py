import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from logferry import Store, Tables
from logferry.operators.joins import BROADCAST_BYTES_SETTING
from logferry.operators.ordered import SLICE_ROWS_SETTING
from logferry.session import RECOMMENDED_SETTINGS
from logferry.sources.store import Step
from tests import awkward
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with DST to check that results don't depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sliced(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table plans: even small groups are sliced, joins salted."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "16")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture
def make_tables(spark: SparkSession, tmp_path_factory) -> Callable[..., Tables]:
    """Return a factory that builds input tables from lists of rows, via `write_tables`."""
    return lambda **rows_by_table: Tables.from_folder(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows_by_table)
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Return a context manager that fails a job between writing and publishing a table's files."""

    @contextmanager
    def inject_failure(failing_table: str) -> Iterator[None]:
        original_save = Step.save

        def patched_save(
            step: Step, table: str, write_to: Callable[[str], None]
        ) -> None:
            def write_then_fail(staging_path: str) -> None:
                write_to(staging_path)
                raise RuntimeError("stopped on purpose")

            original_save(
                step, table, write_then_fail if table == failing_table else write_to
            )

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Step, "save", patched_save)
            yield

    return inject_failure
