import json

import pytest

from logferry import Quota, RunStatus
from logferry.operators import export
from logferry.plans.state import load_current_log
from tests.building import code_id, make_guid, record, collect_statuses, values

IN_PROGRESS_RUN = {
    "run_id": make_guid(1, "f"),
    "interface_id": make_guid(1, "e"),
    "run_status_id": code_id(RunStatus.IN_PROGRESS),
}


def get_exported_record_numbers(bodies_df) -> dict[int, list[int]]:
    return {
        company_id: [
            int(element["SSReplicationDataUID"][-12:]) for element in json.loads(body)
        ]
        for company_id, body in values(bodies_df, "company_id", "body")
    }


@pytest.mark.parametrize(
    ("ignore_case", "expected"), [(False, [1, 2, 4, 10]), (True, [1, 2, 4, 10, 12])]
)
def test_compaction_flags_superseded_records(make_tables, ignore_case, expected):
    keys = ["a", "a", "a", "b", "b", "", "  ", None, None, "c", "c ", "d", "D", "e"]
    log = [record(n, primary_key=key) for n, key in enumerate(keys, start=1)]
    log += [
        record(20, primary_key="b", origin_seq=5),
        record(21, primary_key="e", origin_seq=None),
        record(22, primary_key="e", table_id=make_guid(2, "d")),
        record(23, primary_key="f", table_id=None),
        record(24, primary_key="f", table_id=None),
        record(25, primary_key="e", company=2),
    ]
    tables = make_tables(change_log=log)
    batches_df = export.oldest_ready(
        tables.change_log, tables.branches, tables.catalog, Quota()
    )
    flagged_df = export.flag_superseded(batches_df, ignore_case=ignore_case)
    assert list(collect_statuses(flagged_df.filter("superseded"))) == expected


def test_quota_rejects_zero_batch_size():
    with pytest.raises(ValueError, match="batch_size"):
        Quota(0)
