"""Tests for importing deliveries and dumps. The malformed bodies and lines are synthetic."""

import json

import pytest
from pyspark.sql import functions as F
from logferry.functions.ids import NIL_GUID
from logferry.plans.state import load_current_inbox
from logferry.schema import RECORD_FIELDS
from logferry.sources.dumps import scan_change_log
from tests.building import (
    make_delivery,
    record,
    collect_rows,
    collect_statuses,
    values,
)

DELIVERIES = [
    make_delivery(
        11,
        [
            record(2, secondary_branch_id=NIL_GUID, table_id=NIL_GUID),
            record(1, payload="edited"),
        ],
    ),
    make_delivery(12, [record(2, payload="edited")]),
    make_delivery(
        13,
        [
            record(0, record_id=NIL_GUID),
            record(3, company=2),
            record(3, origin_seq=None),
        ],
    ),
    make_delivery(14, [record(0, record_id=None)]),
    make_delivery(15, None),
    make_delivery(16, [record(4), record(5, branch_id="n/a")]),
    make_delivery(17, '[{"PrimaryKey": "cut'),
]


@pytest.mark.parametrize("file_format", ["csv", "parquet", "orc"])
def test_scan_change_log_reads_tabular_formats(
    spark, make_tables, tmp_path, file_format
):
    log = [
        record(1, payload='a, "b"'),
        record(2, None, created_at=None),
        record(3, table_id="?"),
    ]
    renamed_cols = (F.col(field.name).alias(field.keys[0]) for field in RECORD_FIELDS)
    dump_path = str(tmp_path / "dump")
    options = {"header": "true"}
    make_tables(change_log=log).change_log.select(*renamed_cols).write.save(
        dump_path, file_format, **options
    )

    parsed_df = scan_change_log(spark, file_format, dump_path, options).orderBy(
        "record_id"
    )
    assert (
        collect_rows(parsed_df.filter("reason IS NULL").drop("reason", "line"))
        == log[:2]
    )
    assert collect_statuses(
        parsed_df.filter("reason = 'table_id: bad_guid' AND line LIKE '%?%'")
    ) == {3: 1}
