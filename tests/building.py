"""Builders for small test tables and messages. All ids and contents are synthetic."""

import json
from datetime import datetime, timedelta
from enum import IntEnum
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from logferry.codes import CATALOG_KINDS, InterfaceType, Status
from logferry.schema import ACK_FIELDS, RECORD_FIELDS, TABLE_SCHEMAS, schema_of

START = datetime(2024, 1, 10)
NOW = datetime(2024, 2, 1)


def make_guid(number: int, prefix_char: str = "a") -> str:
    return f"{prefix_char * 8}-0000-0000-0000-{number:012d}"


def code_id(code: IntEnum) -> str:
    return make_guid(100 * list(CATALOG_KINDS).index(type(code)) + code.value, "c")


def get_branch_id(company_id: int) -> str:
    """Return a company's branch id in the default `BRANCHES`."""
    return make_guid(company_id, "b")


def at_minute(number: float) -> datetime:
    return START + timedelta(minutes=number)


CATALOG = [
    {
        "code_id": code_id(code),
        "kind": kind,
        "code": code.value,
        "labels": [{"lang": "en", "label": code.name}],
    }
    for enum_cls, kind in CATALOG_KINDS.items()
    for code in enum_cls
]
BRANCHES = [{"branch_id": get_branch_id(n), "company_id": n} for n in (1, 2, 3)]
INTERFACES = [
    {
        "interface_id": make_guid(n, "e"),
        "interface_type_id": code_id(InterfaceType.SYNCHRONIZATION),
        "company_id": n,
    }
    for n in (1, 2)
]


def record(
    number: int, status: Status | None = Status.READY, company: int = 1, **values
) -> dict:
    """Build a change record whose id, sequence, key and timestamp are derived from `number`."""
    defaults = {
        "record_id": make_guid(number),
        "origin_seq": number,
        "table_id": make_guid(1, "d"),
        "primary_key": f"key {number}",
        "payload": f"payload {number}",
        "created_at": at_minute(number),
        "created_by": 7,
        "branch_id": get_branch_id(company),
        "is_delete": False,
        "status_id": status and code_id(status),
    }
    return dict.fromkeys(field.name for field in RECORD_FIELDS) | defaults | values


def make_inbox_record(
    number: int, status: Status | None = Status.TO_PROCESS, **values
) -> dict:
    """Build an inbox record, with `batch_id` defaulting to 1."""
    return record(number, status, **{"batch_id": 1, **values})


def wire_object(row: dict) -> dict:
    values = {**row, "created_at": row["created_at"] and row["created_at"].isoformat()}
    return {field.keys[0]: values[field.name] for field in RECORD_FIELDS}


def make_delivery(batch_id: int, content: list[dict] | str | None) -> dict:
    """Build a `change_batches` row from a list of records or a raw body."""
    body = (
        json.dumps([*map(wire_object, content)])
        if isinstance(content, list)
        else content
    )
    return {"batch_id": batch_id, "received_at": START, "body": body}


def make_message(batch_id: int, kind: str, content: list[tuple] | str | None) -> dict:
    """Build an `ack_batches` row from (record id, status) pairs or a raw body."""
    if isinstance(content, list):
        keys = [field.keys[kind == "answer"] for field in ACK_FIELDS]
        pairs = (
            (record_id, status and code_id(status)) for record_id, status in content
        )
        content = json.dumps([dict(zip(keys, pair)) for pair in pairs])
    return {"batch_id": batch_id, "kind": kind, "received_at": START, "body": content}


def make_probe(link_id: int, seq: int, mbps: float | None = 8.0) -> dict:
    """Build a one-second probe row, marked as failed if `mbps` is None."""
    metrics = {
        "n_bytes": int((mbps or 0) * 131072),
        "seconds": 1.0,
        "ok": mbps is not None,
    }
    return {"link_id": link_id, "seq": seq, "ts": at_minute(seq), **metrics}


def make_transmission(
    link_id: int, seq: int, seconds: float, attempted: int, succeeded: int
) -> dict:
    result = {"seconds": seconds, "attempted": attempted, "succeeded": succeeded}
    return {"link_id": link_id, "seq": seq, "ts": at_minute(seq), **result}


def land(folder: Path, table: str, rows: list[dict]) -> str:
    """Write rows to a new Parquet file in `folder`, using the schema of `table`."""
    folder.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(schema_of(table))
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / ".landing")
    (folder / ".landing").rename(folder / f"{uuid4().hex}.parquet")
    return str(folder)


def write_tables(folder: Path, **given: list[dict]) -> str:
    """Write all tables to `folder`. Omitted dimension tables get defaults; the rest are empty."""
    rows_by_table = {
        "code_catalog": CATALOG,
        "branches": BRANCHES,
        "interfaces": INTERFACES,
        **given,
    }
    for table in TABLE_SCHEMAS:
        land(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as scalars, or several as tuples, sorted ascending with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_statuses(records: DataFrame) -> dict[int, Status | None]:
    """Map each record's number to its status, asserting that record ids are unique."""
    status_by_id = {code_id(status): status for status in Status}
    pairs = values(records, "record_id", "status_id")
    assert len(pairs) == len(dict(pairs))
    return {
        int(record_id[-12:]): status_by_id.get(status_id)
        for record_id, status_id in pairs
    }
