"""Idempotency tests: a rerun with the same output folder returns the same rows and adds no data."""

import pytest

from logferry.queries.lookup import discover_queries
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "name", ["export_record_audit", "import_record_audit", "stream_run_health"]
)
def test_rerun_is_idempotent(spark, awkward_folder, tmp_path, name):
    def run_query():
        result = discover_queries()[name](
            spark, awkward_folder, out=str(tmp_path)
        ).toArrow()
        return result, sorted(tmp_path.rglob("*.parquet"))

    (first_result, first_files), (second_result, second_files) = (
        run_query(),
        run_query(),
    )
    assert first_files and second_files == first_files
    assert_same_rows(second_result, first_result)
