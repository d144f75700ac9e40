"""Generator for a small, random test dataset consisting mostly of edge cases.

Values have low cardinality, so ties, nulls and boundary values are common. The data is also skewed:
one company, business key, record, station and link each account for a third or more of their table.
"""

import json
from datetime import datetime, timedelta
from random import Random

from logferry.codes import InterfaceType, RunStatus, Status
from logferry.functions.ids import NIL_GUID
from tests.building import code_id, make_delivery, make_guid, make_message, record

_N_RECORDS = 1500
_BRANCHES = [make_guid(n, "b") for n in range(14)]
_COMPANIES = [
    1,
    1,
    1,
    2,
    2,
    3,
    None,
    4,
    5,
    6,
    6,
    7,
]  # The remaining branches are unmapped.
_STATUS_IDS = [
    *map(code_id, Status),
    None,
    NIL_GUID,
    make_guid(999, "c"),
    code_id(RunStatus.IN_PROGRESS),
]
_KEYS = ["a", "a ", "A", " a", "a\t", "b:1", "\u00e9", "e\u0301", "", "  ", None]
_PAYLOADS = [
    "x",
    "x ",
    "",
    None,
    'quote " and \\ and\nline',
    "\u4e16\U0001f600",
    '{"a": [1]}',
]
_MESSAGES = [
    None,
    None,
    "",
    " \n",
    f"Row  12 of {make_guid(3).upper()}1\tfailed \r\nat 3",
    "Row 7 of x",
]
# Covers a DST gap: an hour that doesn't exist in the test session's time zone.
_BASE_DATES = [
    datetime(2023, 12, 6),
    datetime(2024, 1, 2),
    datetime(2024, 1, 31),
    datetime(2024, 3, 10),
]


def tables(seed: int = 0) -> dict[str, list[dict]]:
    random = Random(seed)
    change_log = [_random_record(random, n) for n in range(1, _N_RECORDS)]
    change_log.append(
        record(0, record_id=NIL_GUID, branch_id=_BRANCHES[0], created_at=None)
    )
    runs = [_random_run(random, n) for n in range(250)]
    return {
        "change_log": change_log,
        "inbox": _random_inbox(random, change_log),
        "change_batches": _with_duplicates(
            random, [_random_delivery(random, n) for n in range(40)]
        ),
        "ack_batches": _with_duplicates(
            random, [_random_message(random, n) for n in range(80)]
        ),
        "run_log": runs,
        "record_audit": [_random_audit_row(random, n) for n in range(1500)],
        "link_probes": _with_duplicates(
            random, _random_telemetry(random, _random_probe, [1, 2, 3, 5, 90])
        ),
        "link_transmissions": _with_duplicates(
            random, _random_telemetry(random, _random_transmission, [1, 2, 4, 91])
        ),
        "branches": [
            {"branch_id": b, "company_id": c} for b, c in zip(_BRANCHES, _COMPANIES)
        ],
        "interfaces": [
            {
                "interface_id": make_guid(n, "e"),
                "interface_type_id": (
                    code_id(InterfaceType.SYNCHRONIZATION) if n < 5 else None
                ),
                "company_id": company_id,
            }
            for n, company_id in enumerate([1, 1, 2, None, 8, 3])
        ],
        "link_policies": [
            {"policy_id": 1},
            {"policy_id": 2, "target_seconds": -1.0},
            {
                "policy_id": 3,
                "min_size": 9,
                "max_size": 2,
                "ok_rate": 7.0,
                "duration_alpha": 2.0,
            },
        ],
    }


def _skewed_choice(random: Random, hot_value: object, other_values: list) -> object:
    return hot_value if random.random() < 0.5 else random.choice(other_values)


def _random_timestamp(random: Random, nullable: bool = True) -> datetime | None:
    if nullable and random.random() < 0.05:
        return None
    offset = timedelta(
        minutes=random.choice([-30, 0, 1, 10, 11, 30, 60, 90, 150, 360, 361])
    )
    return (
        random.choice(_BASE_DATES)
        + offset
        + timedelta(microseconds=random.choice([0, 0, 0, 1]))
    )


def _random_record(random: Random, index: int) -> dict:
    return record(
        index,
        origin_seq=None if random.random() < 0.05 else random.randrange(-5, 500),
        table_id=_skewed_choice(
            random,
            make_guid(1, "d"),
            [make_guid(1, "d"), make_guid(2, "d"), NIL_GUID, None],
        ),
        primary_key=_skewed_choice(random, "a", _KEYS),
        payload=random.choice(_PAYLOADS),
        created_at=_random_timestamp(random),
        created_by=random.choice([None, 0, 2**40]),
        branch_id=_skewed_choice(random, _BRANCHES[0], [*_BRANCHES, None, NIL_GUID]),
        is_delete=random.choice([False, False, True, None]),
        secondary_branch_id=random.choice(
            _BRANCHES if random.random() < 0.01 else [None, NIL_GUID]
        ),
        source_station_id=random.choice([None, NIL_GUID, make_guid(1, "f")]),
        status_id=_skewed_choice(
            random, code_id(Status.READY), [code_id(Status.CLAIMED)] * 9 + _STATUS_IDS
        ),
    )


def _random_inbox(random: Random, change_log: list[dict]) -> list[dict]:
    purged_records = [_random_record(random, _N_RECORDS + n) for n in range(30)]
    rows = []
    for sent_record in random.sample(change_log, 600) + purged_records:
        replacement_values = _random_record(random, 0)
        mutated_fields = random.sample(
            list(replacement_values)[1:], random.choice([0, 0, 1, 3])
        )
        status_id = _skewed_choice(random, code_id(Status.TO_PROCESS), _STATUS_IDS)
        inbox_fields = {"status_id": status_id, "batch_id": random.randrange(20)}
        rows.append(
            sent_record
            | {name: replacement_values[name] for name in mutated_fields}
            | inbox_fields
        )
    return rows


def _random_record_id(random: Random) -> str:
    return _skewed_choice(
        random, make_guid(1), [make_guid(random.randrange(_N_RECORDS + 60))]
    )


def _random_delivery(random: Random, batch_id: int) -> dict:
    ids = [_random_record_id(random).upper() for _ in range(random.randrange(6))] + [
        NIL_GUID,
        None,
    ]
    records = [
        _random_record(random, 0) | {"record_id": x}
        for x in random.sample(ids, len(ids) - 1)
    ]
    valid_delivery = make_delivery(batch_id, records)
    # Deliberately malformed bodies.
    invalid_records_body = json.dumps(
        [*json.loads(valid_delivery["body"]), {"IsDelete": 2, "CreateUserUID": "x"}, 5]
    )
    malformed_bodies = [
        None,
        "",
        "[]",
        "null",
        valid_delivery["body"][:-1],
        valid_delivery["body"] + "]",
        invalid_records_body,
    ]
    return (
        valid_delivery
        if random.random() < 0.7
        else make_delivery(batch_id, random.choice(malformed_bodies))
    )


def _random_message(random: Random, batch_id: int) -> dict:
    ids = [_random_record_id(random) for _ in range(random.randrange(9))] + [
        NIL_GUID,
        None,
    ]
    id_status_pairs = [
        (x, random.choice([*Status, None])) for x in random.sample(ids, len(ids) - 1)
    ]
    content = (
        id_status_pairs
        if random.random() < 0.8
        else random.choice([None, "[]", "{", "[{}, 1]"])
    )
    return make_message(
        batch_id, random.choice(["question", "answer", "answer", "Answer"]), content
    )


def _random_run(random: Random, index: int) -> dict:
    return {
        "run_id": make_guid(index, "f"),
        "interface_id": _skewed_choice(
            random, make_guid(0, "e"), [make_guid(random.randrange(8), "e"), None]
        ),
        "branch_id": _skewed_choice(random, _BRANCHES[0], [*_BRANCHES, None, NIL_GUID]),
        "station_id": _skewed_choice(
            random, make_guid(1, "f"), [make_guid(2, "f"), NIL_GUID, None]
        ),
        "run_status_id": random.choice(
            [*map(code_id, [*RunStatus, RunStatus.FAILED]), None]
        ),
        "error_message": random.choice(_MESSAGES),
        "created_at": _random_timestamp(random),
    }


def _random_audit_row(random: Random, index: int) -> dict:
    common_status_ids = [
        code_id(Status.READY),
        code_id(Status.TO_PROCESS),
        code_id(Status.TO_PROCESS),
    ]
    return {
        "audit_id": make_guid(index, "9"),
        "run_id": _skewed_choice(
            random, make_guid(1, "f"), [make_guid(random.randrange(270), "f")]
        ),
        "record_id": _random_record_id(random),
        "status_id": random.choice(common_status_ids * 9 + _STATUS_IDS),
        "error_message": random.choice(_MESSAGES),
        "created_at": _random_timestamp(random, nullable=False),
    }


def _random_probe(random: Random) -> dict:
    return {
        "n_bytes": random.choice([2**20] * 12 + [0, None]),
        "seconds": random.choice([0.5, 1.0, 1.1, 2.0] * 4 + [9.0, 0.001, None]),
        "ok": random.random() < 0.85,
    }


def _random_transmission(random: Random) -> dict:
    attempted = random.choice([20, 20, 40, 75, 0, -1])
    return {
        "seconds": random.choice([0.1, 0.5, 1.0, 2.0, 30.0, 0.0, -1.0]),
        "attempted": attempted,
        "succeeded": _skewed_choice(random, attempted, [attempted, 19, 0, -1, 90]),
    }


def _random_telemetry(
    random: Random, make_measurement, link_ids: list[int]
) -> list[dict]:
    return [
        {
            "link_id": link_id,
            "seq": seq,
            "ts": _random_timestamp(random, nullable=False),
            **make_measurement(random),
        }
        for link_id in link_ids
        for seq in random.sample(
            range(-3, 90), 64 if link_id == 1 else random.randrange(1, 25)
        )
    ]


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    return rows + random.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
