"""Tests for parsing and serializing batch bodies. The malformed JSON is synthetic test data."""

import json
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from logferry import Quota, Tables
from logferry.functions.ids import NIL_GUID
from logferry.operators import export, wire
from logferry.queries import stages
from logferry.schema import ACK_FIELDS, RECORD_COLUMNS, RECORD_FIELDS
from tests.building import (
    make_delivery,
    make_guid,
    make_message,
    collect_rows,
    values,
    write_tables,
)

BODY_VALIDATION_CASES = [
    (None, "accepted"),
    ("[]", "accepted"),
    ("{}", "accepted"),
    (' \r\n\t[ {"Unknown": {"deep": [1, "]"]}} , {} ]\n', "accepted"),
    ('[{"isdelete": "not read"}]', "accepted"),
    ("[{}, 2]", "failed"),
    ("[{}, null]", "failed"),
    ('["{}"]', "failed"),
    ('[""]', "failed"),
    ("[[{}]]", "failed"),
    ("", "invalid"),
    (" ", "invalid"),
    ("5", "invalid"),
    ("null", "invalid"),
    ('"[]"', "invalid"),
    ("[{}", "invalid"),
    ("[{},]", "invalid"),
    ("[{}] retry", "invalid"),
    ("[{}] []", "invalid"),
    ("[{}],[{}]", "invalid"),
    ("{},{}", "invalid"),
    ("[{}],[{}]]}", "invalid"),
    ('[{}]],"other":[[]', "invalid"),
    ('[]],"list":[[{}]', "invalid"),
    ('{}]],"list":[[{}', "invalid"),
    ("[{'PrimaryKey': 'a'}]", "invalid"),
    ('[{"Unknown": NaN}]', "invalid"),
    ('[{"Unknown": 01}]', "invalid"),
    ('[{"Unknown": "raw\ttab"}]', "invalid"),
    ('[{"PrimaryKey": "\\x"}]', "invalid"),
    ("[{}] // note", "invalid"),
    ("\ufeff[]", "invalid"),
    ("[{1.5: 2}]", "invalid"),
    ('[{"Unknown": "open\\1.5}]', "invalid"),
]

INVALID = object()
FIELD_CONVERSION_CASES = [
    ("table_id", make_guid(1).upper(), make_guid(1)),
    ("table_id", make_guid(1) + "\n", INVALID),
    ("table_id", "{" + make_guid(1) + "}", INVALID),
    ("table_id", "", INVALID),
    ("origin_seq", -(2**63), -(2**63)),
    ("origin_seq", "007", 7),
    ("origin_seq", 2**63, INVALID),
    ("origin_seq", 1.0, INVALID),
    ("origin_seq", "+1", INVALID),
    ("origin_seq", " 1", INVALID),
    ("origin_seq", True, INVALID),
    ("is_delete", 1, True),
    ("is_delete", "false", False),
    ("is_delete", "True", INVALID),
    ("is_delete", 2, INVALID),
    ("payload", "", ""),
    ("payload", 12, "12"),
    ("payload", False, "false"),
    ("payload", {"a": [1, None]}, '{"a":[1,null]}'),
    ("created_at", "2024-03-10T02:30:00", datetime(2024, 3, 10, 2, 30)),
    ("created_at", "2024-01-01T00:00:00.5Z", datetime(2024, 1, 1, 0, 0, 0, 500000)),
    (
        "created_at",
        "2024-01-01T23:59:59.9999999-05:00",
        datetime(2024, 1, 1, 23, 59, 59, 999999),
    ),
    ("created_at", "0001-01-01T00:00:00", datetime(1, 1, 1)),
    ("created_at", "2023-02-29T00:00:00", INVALID),
    ("created_at", "2024-01-01T24:00:00", INVALID),
    ("created_at", "2024-01-01T00:00:60", INVALID),
    ("created_at", "2024-01-01T00:00:001", INVALID),
    ("created_at", "2024-01-01T00:00:00.", INVALID),
    ("created_at", "2024-01-01 00:00:00", INVALID),
    ("created_at", "2024-01-01", INVALID),
]
FIELDS_BY_NAME = {field.name: field for field in RECORD_FIELDS}


def make_body_with_field(name: str, value: object) -> str:
    return json.dumps([{}, {FIELDS_BY_NAME[name].keys[0]: value}])


def generate_mutated_bodies() -> list[str]:
    """Fuzz a valid body by deleting, replacing or inserting up to two characters per sample."""
    rng, bodies = Random(0), []
    for _ in range(3000):
        chars = list(
            '[{"PrimaryKey": "a\\"b", "x": [-1.5e3, true, null]}, {"DataRecord": {}}]'
        )
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(
                ["", *"[]{}\",:\\ 0e.'-\n"]
            )
        bodies.append("".join(chars))
    return bodies


@pytest.fixture(scope="module")
def validated(spark, tmp_path_factory) -> dict[str | None, dict]:
    """Validate the shared test bodies in a single pass and return the results keyed by body."""
    bodies = [body for body, _ in BODY_VALIDATION_CASES] + generate_mutated_bodies()
    bodies += [
        make_body_with_field(name, value) for name, value, _ in FIELD_CONVERSION_CASES
    ]
    batches = [make_delivery(n, body) for n, body in enumerate(bodies)]
    folder = write_tables(tmp_path_factory.mktemp("bodies"), change_batches=batches)
    validated_df = wire.validate_batches(
        Tables.from_folder(spark, folder).change_batches, RECORD_FIELDS
    )
    return {bodies[row["batch_id"]]: row for row in collect_rows(validated_df)}


@pytest.mark.parametrize(("body", "verdict"), BODY_VALIDATION_CASES)
def test_body_validation_verdict(validated, body, verdict):
    assert validated[body]["verdict"] == verdict


@pytest.mark.parametrize(("name", "value", "expected"), FIELD_CONVERSION_CASES)
def test_field_conversion(validated, name, value, expected):
    batch = validated[make_body_with_field(name, value)]
    if expected is INVALID:
        assert batch["faults"] == [
            {"pos": 1, "field": name, "reason": f"bad_{FIELDS_BY_NAME[name].kind}"}
        ]
        assert batch["elements"] == []
    else:
        assert batch["elements"][1][name] == expected


def test_preserves_numeric_literals_and_accepts_long_or_deeply_nested_values(
    make_tables,
):
    long_key = "k\\n" * 30_000 + "PrimaryKey"
    nested_array = "[" * 5000 + "9" * 1100 + "]" * 5000
    payloads = [
        *("1.10", "1e400", "-0", "12345678901234567890.123456789", "9" * 1100),
        '{"amount":19.990000000000000001,"note":"1.10 \\" 2.0","list":[1E+2,-0.0]}',
        "[" * 1000 + "]" * 1000,
        f'{{"{long_key}":1.0}}',
    ]
    bodies = [
        f'[{{"{long_key}" : {nested_array}, "DataRecord": {value} }}]'
        for value in payloads
    ]
    bodies += [f'{{"DataRecord":{value}}}' for value in payloads] + [
        "[{}, 1.5, {}]",
        "[1.5",
    ]
    tables = make_tables(
        change_batches=[make_delivery(n, body) for n, body in enumerate(bodies)]
    )
    validated_df = wire.validate_batches(tables.change_batches, RECORD_FIELDS)
    batches = collect_rows(validated_df.orderBy("batch_id"))
    actual = [
        (e["payload"], e["primary_key"]) for batch in batches for e in batch["elements"]
    ]
    assert actual == [(value, None) for value in payloads * 2]
    rejected = [(batch["verdict"], batch["n_elements"]) for batch in batches[-2:]]
    assert rejected == [("failed", 3), ("invalid", 0)]


def test_deeply_nested_values_are_read_as_strings_and_validated(make_tables):
    def nest_json(inner: str) -> str:
        return '{"a":[' * 1500 + inner + "]}" * 1500

    nested_object = '{"a":' * 1001 + "1" + "}" * 1001
    spaced = nest_json(r' 1.10 , "} \" \\" , true ')
    compact = nest_json(r'1.10,"} \" \\",true')
    # The last five bodies are intentionally malformed.
    bodies = [
        f' [ {{"PrimaryKey": [ 1 ], "DataRecord": {spaced} }}, {{"DataRecord": "[ x"}} ] ',
        f'{{"DataRecord": {nested_object}}}',
        f'[{{"IsDelete": {nested_object}}}]',
        f"[{{}}, [{nested_object}]]",
        *(
            f'[{{"DataRecord": {nest_json(inner)}}}]'
            for inner in ("tr ue", "1,", r'"\x"', "[}")
        ),
        f'{{"DataRecord": {nested_object}}}, "more": 1',
    ]
    tables = make_tables(
        change_batches=[make_delivery(n, body) for n, body in enumerate(bodies)]
    )
    validated_df = wire.validate_batches(tables.change_batches, RECORD_FIELDS)
    batches = collect_rows(validated_df.orderBy("batch_id"))
    assert [b["verdict"] for b in batches] == ["accepted"] * 2 + ["failed"] * 2 + [
        "invalid"
    ] * 5
    actual = [
        (e["payload"], e["primary_key"]) for batch in batches for e in batch["elements"]
    ]
    assert actual == [(compact, "[1]"), ("[ x", None), (nested_object, None)]


def test_verdicts_match_strict_json_parser(validated):
    def get_expected_verdict(body: str) -> str:
        try:
            value = json.loads(body)
        except ValueError:
            return "invalid"
        elements = value if isinstance(value, list) else [value]
        return "accepted" if all(isinstance(x, dict) for x in elements) else "failed"

    expected = {body: get_expected_verdict(body) for body in generate_mutated_bodies()}
    assert {"accepted", "invalid"} <= set(expected.values())
    assert {body: validated[body]["verdict"] for body in expected} == expected


def test_uppercase_ack_key_takes_precedence(make_tables):
    body = [
        {"ssReplicationDataUID": make_guid(1), "SSReplicationDataUID": make_guid(2)},
        {"ssReplicationDataUID": make_guid(3), "SSReplicationDataUID": None},
        {"SsReplicationDataUID": make_guid(4)},
    ]
    tables = make_tables(ack_batches=[make_message(1, "answer", json.dumps(body))])
    acks_df = wire.explode_elements(
        wire.validate_batches(tables.ack_batches, ACK_FIELDS)
    )
    assert values(acks_df, "pos", "record_id") == [
        (0, make_guid(2)),
        (1, make_guid(3)),
        (2, None),
    ]


def to_wire_record(row: dict) -> dict:
    return {
        f.name: row[f.name] or NIL_GUID if f.kind == "guid" else row[f.name]
        for f in RECORD_FIELDS
    }


def parse_body(body: str) -> list[dict]:
    rows = [
        {f.name: element[f.keys[0]] for f in RECORD_FIELDS}
        for element in json.loads(body)
    ]
    timestamps = (
        row["created_at"] and datetime.fromisoformat(row["created_at"]) for row in rows
    )
    return [row | {"created_at": timestamp} for row, timestamp in zip(rows, timestamps)]


def test_export_bodies_contain_compacted_records_in_order(spark, awkward_folder):
    tables = Tables.from_folder(spark, awkward_folder)
    claimed_df = export.claim_records(
        tables.change_log, tables.branches, tables.catalog, Quota()
    )
    expected = {}
    for row in collect_rows(export.compact_batch(claimed_df).orderBy("pos")):
        expected.setdefault(row["company_id"], []).append(to_wire_record(row))
    bodies = values(stages.encode_batches(spark, awkward_folder), "company_id", "body")
    assert {company_id: parse_body(body) for company_id, body in bodies} == expected
    assert tuple(expected[1][0]) == RECORD_COLUMNS


def test_batch_ids_are_unique_and_increasing_per_company(sliced):
    company_id = F.when(F.col("id") < 100, 0).otherwise(F.col("id")).alias("company_id")
    batches_df = sliced.range(3000).select(company_id, F.col("id").alias("batch_no"))
    assignments = values(
        wire.assign_batch_ids(batches_df, ["batch_no"], 50), "batch_no", "batch_id"
    )
    batch_ids = [batch_id for _, batch_id in assignments]
    assert len(set(batch_ids)) == 3000 and min(batch_ids) > 50
    assert batch_ids[:100] == sorted(batch_ids[:100])
