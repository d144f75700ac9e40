"""Reconciliation of sender and receiver, and checks for causes of data drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.codes import CATALOG_KINDS, FINAL_STATUSES, Status
from logferry.frames import total, union_all
from logferry.functions.ids import NIL_GUID, is_set, nil_to_null
from logferry.functions.records import payload_digest
from logferry.operators import handshake, wire
from logferry.operators.joins import join_lookup
from logferry.operators.ordered import (
    OrderedGroups,
    first_after,
    last_before,
    max_before,
)
from logferry.operators.selection import with_company_id
from logferry.operators.versions import get_row_versions
from logferry.schema import ACK_FIELDS, BUSINESS_KEY, RECORD_FIELDS
from logferry.sources.scratch import materialize
from logferry.sources.tables import Tables

# Statuses in which the sender has a response from the receiver and will not resend the record.
_ANSWERED_STATUSES = (
    Status.SENT,
    Status.SYNCHRONIZED,
    Status.TO_PROCESS,
    Status.RECEIVE_ERROR,
    Status.PROCESS_ERROR,
)

# Maps each table to its foreign key columns and the kind of id that each references.
_FOREIGN_KEYS = {
    "change_log": {
        "branch_id": "branch",
        "secondary_branch_id": "branch",
        "status_id": "status",
    },
    "inbox": {"branch_id": "branch", "status_id": "status"},
    "run_log": {"branch_id": "branch", "interface_id": "interface"},
    "record_audit": {"run_id": "run", "record_id": "record"},
}


def compare_records(tables: Tables) -> DataFrame:
    """Find records that are unexpectedly missing on one side or differ between the two sides."""
    compared_columns = {
        "origin_seq": F.col("origin_seq"),
        "table_id": nil_to_null("table_id"),
        "primary_key": F.col("primary_key"),
        "payload": payload_digest(),
        "created_at": F.col("created_at"),
        "branch_id": nil_to_null("branch_id"),
        "is_delete": F.col("is_delete"),
    }
    content = F.struct(
        tables.catalog.code_of("status_id").alias("code"),
        *(value.alias(name) for name, value in compared_columns.items()),
    )
    joined = tables.change_log.select("record_id", content.alias("sender")).join(
        tables.inbox.select("record_id", content.alias("receiver")), "record_id", "full"
    )
    sender = F.col("sender")
    receiver = F.col("receiver")
    mismatches = (
        F.when(~sender[name].eqNullSafe(receiver[name]), name)
        for name in compared_columns
    )
    differing = F.when(
        sender.isNotNull() & receiver.isNotNull(), F.concat_ws(",", *mismatches)
    )
    finding = (
        F.when(sender.isNull(), "receiver_only")
        .when(
            receiver.isNull()
            & sender["code"].isin([s.value for s in _ANSWERED_STATUSES]),
            "lost",
        )
        .when(
            receiver.isNull() & (sender["code"] == Status.CLAIMED.value), "unconfirmed"
        )
        .when(differing != "", "differs")
    )
    return joined.select(
        "record_id",
        finding.alias("finding"),
        differing.alias("differing"),
        sender["code"].alias("sender_code"),
        receiver["code"].alias("receiver_code"),
    ).dropna(subset="finding")


def compute_table_digests(records: DataFrame, branches: DataFrame) -> DataFrame:
    """Return `n_rows` and a 128-bit `digest` of the latest row versions per company and table.

    Each row key is hashed with its highest sequence number. The hashes are combined with XOR, so
    the digest does not depend on partitioning.
    """
    latest_versions = (
        get_row_versions(records, branches).groupBy(*BUSINESS_KEY).max("origin_seq")
    )
    digest_parts = (
        F.lpad(
            F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "row_key", "max(origin_seq)"))),
            16,
            "0",
        )
        for seed in range(2)
    )
    return latest_versions.groupBy("company_id", "table_id").agg(
        F.count("*").alias("n_rows"), F.lower(F.concat(*digest_parts)).alias("digest")
    )


def compare_digests(sender: DataFrame, receiver: DataFrame) -> DataFrame:
    """Compare the sender's and receiver's `compute_table_digests` results per company and table."""
    joined = sender.alias("s").join(
        receiver.alias("r"), ["company_id", "table_id"], "full"
    )
    return joined.select(
        "company_id",
        "table_id",
        F.coalesce("s.n_rows", F.lit(0)).alias("sender_rows"),
        F.coalesce("r.n_rows", F.lit(0)).alias("receiver_rows"),
        F.col("s.digest").eqNullSafe(F.col("r.digest")).alias("in_sync"),
        F.col("s.digest").alias("sender_digest"),
        F.col("r.digest").alias("receiver_digest"),
    )


def find_sequence_gaps(tables: Tables) -> DataFrame:
    """Find gaps in each company's received sequence numbers and count the sender's records in them.

    The sequence numbers of both sides are unioned and each is assigned the last received number
    before it. This avoids a range join between gaps and records.
    """
    sides = [
        tables.inbox.select("record_id", "branch_id", "origin_seq"),
        tables.change_log.select(
            "record_id",
            "branch_id",
            "origin_seq",
            tables.catalog.matches("status_id", Status.PROCESSED).alias("superseded"),
        ),
    ]
    records = union_all(sides).dropna(subset="origin_seq")
    per_seq = (
        with_company_id(records, tables.branches)
        .groupBy("company_id", "origin_seq")
        .agg(
            F.bool_or(F.col("superseded").isNull()).alias("received"),
            F.count_if("superseded").alias("n_superseded"),
            F.count_if(~F.col("superseded")).alias("n_other"),
        )
    )
    received_seq = F.when(F.col("received"), F.col("origin_seq"))
    with_lower_bound = OrderedGroups.of(per_seq, ["company_id"], ["origin_seq"]).scan(
        below=max_before(received_seq)
    )
    count_columns = ("n_superseded", "n_other")
    seq_ranges = with_lower_bound.groupBy("company_id", "below").agg(
        F.max(received_seq).alias("above"),
        *(
            total(F.when(~F.col("received"), F.col(name))).alias(name)
            for name in count_columns
        ),
    )
    start = F.try_add("below", F.lit(1))
    end = F.try_subtract("above", F.lit(1))
    return seq_ranges.filter(start <= end).select(
        "company_id",
        start.alias("gap_start"),
        end.alias("gap_end"),
        F.try_subtract("above", start).alias("n_missing"),
        *count_columns,
    )


def find_out_of_order_arrivals(tables: Tables) -> DataFrame:
    """Find versions that arrived in a later batch than a newer version of the same business row."""
    # Rows are sorted by sequence number within a batch, so a higher one must be from an earlier batch.
    order_by = ["batch_id", "origin_seq", "record_id"]
    versions = get_row_versions(tables.inbox, tables.branches).select(
        *BUSINESS_KEY, *order_by
    )
    with_running_max = OrderedGroups.of(versions, BUSINESS_KEY, order_by).scan(
        newer_seq=max_before(F.col("origin_seq"))
    )
    return with_running_max.filter("newer_seq > origin_seq").select(
        "record_id", *BUSINESS_KEY, "batch_id", "origin_seq", "newer_seq"
    )


def conflicting_replays(tables: Tables) -> DataFrame:
    """Find records redelivered with different content, which the import would discard."""
    content = F.struct(
        "origin_seq", "primary_key", payload_digest().alias("payload"), "is_delete"
    )
    validated = wire.validate_batches(tables.change_batches, RECORD_FIELDS)
    delivered = wire.get_valid_elements(validated).select(
        "record_id", content.alias("content"), "batch_id", "pos"
    )
    existing = tables.inbox.select("record_id", content.alias("content"))
    by_record = union_all([delivered.distinct(), existing]).groupBy("record_id")
    return by_record.agg(
        F.count("*").alias("n_copies"),
        F.count_distinct("content").alias("n_contents"),
        F.bool_or(F.col("batch_id").isNull()).alias("in_inbox"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    ).filter(F.col("n_contents") > 1)


def find_answer_regressions(tables: Tables) -> DataFrame:
    """Find pending handshake answers that would overwrite a final status with a non-final one."""
    status_code = tables.catalog.code_of("status_id")
    answer_batches = handshake.filter_by_kind(tables.ack_batches, handshake.ANSWER)
    elements = wire.get_valid_elements(
        wire.validate_batches(answer_batches, ACK_FIELDS)
    )
    answers = elements.select(
        "batch_id", "pos", "record_id", status_code.alias("new_code")
    ).distinct()
    transitions = OrderedGroups.of(
        materialize(answers, "answers"), ["record_id"], ["batch_id", "pos"]
    ).scan(
        previous=last_before(F.struct("new_code")), next_pos=first_after(F.col("pos"))
    )
    current_statuses = tables.change_log.select(
        "record_id", F.struct(status_code.alias("new_code")).alias("logged")
    )

    def is_final(column: str) -> Column:
        return F.coalesce(
            F.col(column).isin([status.value for status in FINAL_STATUSES]),
            F.lit(False),
        )

    return (
        join_lookup(transitions, current_statuses, "record_id", salt_by="batch_id")
        .select(
            "batch_id",
            "pos",
            "record_id",
            F.coalesce("previous", "logged")["new_code"].alias("previous_code"),
            "new_code",
            F.col("next_pos").isNull().alias("is_last"),
        )
        .filter(is_final("previous_code") & ~is_final("new_code"))
    )


def check_referential_integrity(tables: Tables) -> DataFrame:
    """Count the null, nil and dangling values in each foreign key column.

    Foreign keys and parent keys are unioned and aggregated by id, which avoids skewed joins.
    """
    statuses = tables.code_catalog.filter(F.col("kind") == CATALOG_KINDS[Status])
    parent_tables = [
        ("branch", tables.branches, "branch_id"),
        ("status", statuses, "code_id"),
        ("interface", tables.interfaces, "interface_id"),
        ("run", tables.run_log, "run_id"),
        ("record", tables.change_log, "record_id"),
        ("record", tables.inbox, "record_id"),
    ]
    check_names = [
        f"{table}.{column}"
        for table, columns in _FOREIGN_KEYS.items()
        for column in columns
    ]

    def build_key_struct(
        kind: str, column: str, check_index: int | None = None
    ) -> Column:
        check_no = F.lit(check_index).cast("int").alias("check_no")
        return F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"), check_no)

    def explode_keys(df: DataFrame, key_structs: list[Column]) -> DataFrame:
        return df.select(F.inline(F.array(*key_structs)))

    parent_keys = [
        explode_keys(df, [build_key_struct(kind, column)])
        for kind, df, column in parent_tables
    ]
    foreign_keys = [
        explode_keys(
            tables.read(table),
            [
                build_key_struct(kind, key, check_names.index(f"{table}.{key}"))
                for key, kind in columns.items()
            ],
        )
        for table, columns in _FOREIGN_KEYS.items()
    ]
    by_id = union_all([*parent_keys, *foreign_keys]).groupBy("kind", "id")
    per_id = by_id.agg(
        F.bool_or(F.col("check_no").isNull()).alias("is_defined"),
        *(
            F.count_if(F.col("check_no") == i).alias(f"uses_{i}")
            for i in range(len(check_names))
        ),
    )

    def summarize_check(check_index: int) -> Column:
        n_references = F.col(f"uses_{check_index}")
        is_dangling = is_set("id") & ~F.col("is_defined")
        return F.struct(
            F.lit(check_names[check_index]).alias("check_name"),
            total(n_references).alias("n_rows"),
            total(F.when(F.col("id").isNull(), n_references)).alias("n_null"),
            total(F.when(F.col("id") == NIL_GUID, n_references)).alias("n_nil"),
            total(F.when(is_dangling, n_references)).alias("n_dangling"),
            F.count_if(is_dangling & (n_references > 0)).alias("n_dangling_ids"),
        )

    summaries = per_id.agg(
        F.array(*map(summarize_check, range(len(check_names)))).alias("checks")
    )
    return summaries.select(F.inline("checks"))
