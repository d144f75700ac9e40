"""Declared schemas of the replication tables and of the messages on the wire."""

from dataclasses import dataclass
from functools import cache

from pyspark.sql.types import StructType

SQL_TYPES = {
    "guid": "string",
    "text": "string",
    "number": "bigint",
    "boolean": "boolean",
    "time": "timestamp_ntz",
}


@dataclass(frozen=True)
class Field:
    """A column, its kind of value, and the JSON keys it travels under, the preferred one first."""

    name: str
    kind: str
    keys: tuple[str, ...]

    @property
    def sql_type(self) -> str:
        return SQL_TYPES[self.kind]


# A change record. The JSON keys are fixed by the protocol that senders and receiver speak.
RECORD_FIELDS = (
    Field("record_id", "guid", ("SSReplicationDataUID",)),
    Field("origin_seq", "number", ("OriginSequenceNumber",)),
    Field("table_id", "guid", ("SSTableUID",)),
    Field("primary_key", "text", ("PrimaryKey",)),
    Field("payload", "text", ("DataRecord",)),
    Field("created_at", "time", ("CreateDate",)),
    Field("created_by", "number", ("CreateUserUID",)),
    Field("branch_id", "guid", ("MDBranchUID",)),
    Field("logical_branch_id", "guid", ("MDLogicalBranchUID",)),
    Field("is_delete", "boolean", ("IsDelete",)),
    Field("replication_type", "guid", ("SSDataReplicationType",)),
    Field("station_only", "boolean", ("IsOnlyToDisconnectedBuyingStation",)),
    Field("secondary_branch_id", "guid", ("MDSecondaryBranchUID",)),
    Field("source_station_id", "guid", ("MDDisconnectedBuyingStationSourceUID",)),
    Field("status_id", "guid", ("SSReplicationStatusUID",)),
)

# A handshake question or answer. Both spellings of the keys are in use.
ACK_FIELDS = (
    Field("record_id", "guid", ("SSReplicationDataUID", "ssReplicationDataUID")),
    Field("status_id", "guid", ("SSReplicationStatusUID", "ssReplicationStatusUID")),
)

RECORD_COLUMNS = tuple(field.name for field in RECORD_FIELDS)

# The row of a business table that a change record is a version of.
BUSINESS_KEY = ("company_id", "table_id", "row_key")

_RECORD_SCHEMA = ", ".join(f"{field.name} {field.sql_type}" for field in RECORD_FIELDS)

TABLE_SCHEMAS = {
    "change_log": _RECORD_SCHEMA,
    "inbox": f"{_RECORD_SCHEMA}, batch_id bigint",
    "change_batches": "batch_id bigint, received_at timestamp_ntz, body string",
    "ack_batches": "batch_id bigint, kind string, received_at timestamp_ntz, body string",
    "run_log": (
        "run_id string, interface_id string, branch_id string, station_id string, "
        "run_status_id string, error_message string, created_by bigint, created_at timestamp_ntz"
    ),
    "record_audit": (
        "audit_id string, run_id string, record_id string, status_id string, "
        "error_code_id string, error_message string, created_by bigint, created_at timestamp_ntz"
    ),
    "link_probes": (
        "link_id bigint, seq bigint, ts timestamp_ntz, n_bytes bigint, seconds double, ok boolean"
    ),
    "link_transmissions": (
        "link_id bigint, seq bigint, ts timestamp_ntz, seconds double, attempted int, succeeded int"
    ),
    "branches": "branch_id string, company_id bigint",
    "interfaces": "interface_id string, interface_type_id string, company_id bigint",
    "code_catalog": (
        "code_id string, kind string, code int, labels array<struct<lang: string, label: string>>"
    ),
    "link_policies": (
        "policy_id bigint, policy_name string, target_seconds double, min_size int, max_size int, "
        "initial_size int, keep_factor double, grow_step double, ok_rate double, "
        "over_factor double, under_factor double, speed_alpha double, duration_alpha double"
    ),
}


@cache
def schema_of(table: str) -> StructType:
    """A table's declared schema. Parsing it takes a running session."""
    return StructType.fromDDL(TABLE_SCHEMAS[table])
