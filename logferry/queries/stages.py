"""Individual export, import and controller stages, for previewing what a cycle would do.

Unlike the jobs, these queries do not write any output.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.codes import Status
from logferry.functions.controller import UNSET
from logferry.operators import audit, export, ingest, links, selection, wire
from logferry.operators.selection import AGE_ORDER, Quota
from logferry.operators.statuses import update_statuses
from logferry.queries.common import AS_OF
from logferry.schema import RECORD_FIELDS
from logferry.sources.tables import Source, Tables


def resolve_status(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each record's status GUID to its status code."""
    tables = Tables.of(spark, source)
    status_code = tables.catalog.code_of("status_id").alias("status_code")
    return tables.change_log.select("record_id", "status_id", status_code)


def filter_by_status(
    spark: SparkSession, source: Source, status: Status = Status.READY
) -> DataFrame:
    """Return the records with the given status, by default those ready to be sent."""
    tables = Tables.of(spark, source)
    return selection.filter_by_status(tables.change_log, tables.catalog, status)


def scope_to_company(
    spark: SparkSession, source: Source, company_id: int | None = None
) -> DataFrame:
    """Return the exportable records with their company IDs."""
    tables = Tables.of(spark, source)
    scoped = selection.with_company_id(tables.change_log, tables.branches, company_id)
    return scoped.select("record_id", "branch_id", "company_id")


def sync_interfaces(spark: SparkSession, source: Source) -> DataFrame:
    """Return the interfaces that replication runs are logged against."""
    tables = Tables.of(spark, source)
    return audit.get_sync_interfaces(tables.interfaces, tables.catalog)


def oldest_ready(spark: SparkSession, source: Source) -> DataFrame:
    """Return the records that the next export will claim."""
    batch = _select_next_batch(Tables.of(spark, source))
    return batch.select("company_id", *AGE_ORDER)


def sequence_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return each record's delivery position in the next batch, before compaction."""
    positioned = selection.with_delivery_position(
        _select_next_batch(Tables.of(spark, source))
    )
    return positioned.select("company_id", "pos", "record_id", "origin_seq")


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find business rows with multiple versions in the next batch."""
    return export.find_duplicate_keys(
        _select_next_batch(Tables.of(spark, source))
    ).drop("batch_no")


def find_superseded(spark: SparkSession, source: Source) -> DataFrame:
    """Find the superseded versions that the next export will not ship."""
    flagged = export.flag_superseded(_select_next_batch(Tables.of(spark, source)))
    return flagged.filter("superseded").select(
        "record_id", "company_id", "table_id", "primary_key", "origin_seq"
    )


def claim_batch(spark: SparkSession, source: Source) -> DataFrame:
    """Return each record's status after the next export: unconfirmed, superseded or unchanged."""
    tables = Tables.of(spark, source)
    claimed = export.flag_superseded(_select_next_batch(tables))
    status_updates = claimed.withColumn("status_id", export.next_status(tables.catalog))
    return update_statuses(tables.change_log, status_updates).select(
        "record_id", "status_id"
    )


def encode_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize each company's next batch to a JSON body."""
    tables = Tables.of(spark, source)
    claimed = export.claim_records(
        tables.change_log, tables.branches, tables.catalog, Quota()
    )
    return export.encode_records(export.compact_batch(claimed)).drop("batch_no")


def validate_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pending delivery's validation result, element count and error count."""
    validated = _validate_deliveries(Tables.of(spark, source))
    n_faults = F.size("faults").alias("n_faults")
    return validated.select("batch_id", "verdict", "n_elements", n_faults).distinct()


def reject_failed_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deliveries that the import will reject entirely, with the reason for each."""
    rejected = wire.get_rejected_batches(_validate_deliveries(Tables.of(spark, source)))
    return rejected.select("batch_id", "verdict", "reason", "body").dropDuplicates(
        ["batch_id"]
    )


def drop_nil_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the delivered elements that have a non-nil record ID."""
    valid = wire.get_valid_elements(_validate_deliveries(Tables.of(spark, source)))
    return valid.select("batch_id", "pos", "record_id").distinct()


def normalize_optional_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return each delivered record's secondary branch and source station IDs, or null if unset."""
    valid = wire.get_valid_elements(_validate_deliveries(Tables.of(spark, source)))
    normalized = ingest.normalize_optional_ids(valid)
    return normalized.select(
        "batch_id", "pos", "record_id", *ingest.OPTIONAL_IDS
    ).distinct()


def new_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the delivered copy that the import will insert for each new record."""
    tables = Tables.of(spark, source)
    inserts = ingest.new_records(
        wire.get_valid_elements(_validate_deliveries(tables)), tables.inbox
    )
    return inserts.select("record_id", "batch_id", "pos")


def import_run_log(
    spark: SparkSession, source: Source, now: datetime = AS_OF
) -> DataFrame:
    """Return the run log rows that the import will write."""
    tables = Tables.of(spark, source)
    interface_id = audit.get_import_interface_id(tables.interfaces, tables.catalog)
    outcomes = ingest.batch_outcomes(
        _validate_deliveries(tables), interface_id
    ).distinct()
    return audit.build_import_run_log(outcomes, tables.catalog, now)


def probe_throughput(spark: SparkSession, source: Source) -> DataFrame:
    """Return the throughput measured by each probe, or -1 if the probe failed."""
    probes = links.deduplicate_probes(Tables.of(spark, source).link_probes)
    return probes.fillna({"mbps": UNSET})


def transmission_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return each attempted transmission's success rate and time per delivered record."""
    events = links.to_transmission_events(Tables.of(spark, source).link_transmissions)
    return events.dropna(subset="success_rate").drop("kind").distinct()


def _select_next_batch(tables: Tables) -> DataFrame:
    return export.oldest_ready(
        tables.change_log, tables.branches, tables.catalog, Quota()
    )


def _validate_deliveries(tables: Tables) -> DataFrame:
    return wire.validate_batches(tables.change_batches, RECORD_FIELDS)
