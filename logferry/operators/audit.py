"""Run log and audit rows. Ids are derived from row content, so retries produce the same ids."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logferry.codes import InterfaceType, RunStatus, Status
from logferry.functions.ids import deterministic_guid
from logferry.functions.times import timestamp_lit
from logferry.operators.joins import join_dimension
from logferry.operators.wire import DELIVERY_KEY
from logferry.sources.catalog import Catalog

SYSTEM_USER = 0


def get_sync_interfaces(interfaces: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the `interface_id` and `company_id` of the interfaces used for replication."""
    is_sync = catalog.matches("interface_type_id", InterfaceType.SYNCHRONIZATION)
    return interfaces.filter(is_sync).select("interface_id", "company_id")


def get_sync_runs(
    run_log: DataFrame, interfaces: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the runs that belong to a synchronization interface."""
    interface_ids = get_sync_interfaces(interfaces, catalog).select("interface_id")
    return join_dimension(run_log, interface_ids, "interface_id", salt_by="run_id")


def get_import_interface_id(interfaces: DataFrame, catalog: Catalog) -> str | None:
    """Return the id of the interface on which the receiver logs imports for all companies."""
    return (
        get_sync_interfaces(interfaces, catalog).agg(F.max("interface_id")).first()[0]
    )


def get_latest_open_runs(
    run_log: DataFrame, interfaces: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the latest in-progress synchronization run and the count of such runs per company."""
    per_interface = (
        run_log.filter(catalog.matches("run_status_id", RunStatus.IN_PROGRESS))
        .groupBy("interface_id")
        .agg(
            F.max(F.struct("created_at", "run_id")).alias("run"),
            F.count("*").alias("n_open"),
        )
    )
    company_interfaces = get_sync_interfaces(interfaces, catalog).dropna(
        subset="company_id"
    )
    return (
        per_interface.join(company_interfaces, "interface_id")
        .groupBy("company_id")
        .agg(F.max("run").alias("run"), F.sum("n_open").alias("n_open"))
        .select(
            "company_id",
            "run.run_id",
            F.col("run.created_at").alias("opened_at"),
            "n_open",
        )
    )


def build_export_audit(
    exported: DataFrame,
    open_runs: DataFrame,
    now: datetime,
    cycle: int,
    *extra_columns: str
) -> DataFrame:
    """Build one audit row per exported record, keeping its pre-claim status and original user.

    Companies without an open run get no audit rows. `cycle` distinguishes repeated exports of a
    record within one run. `extra_columns` names columns of `exported` to pass through.
    """
    audit_id = deterministic_guid("export", "run_id", "record_id", F.lit(str(cycle)))
    runs = open_runs.select("company_id", "run_id")
    audit_rows = join_dimension(exported, runs, "company_id", salt_by="record_id")
    return audit_rows.select(*_audit_columns(audit_id, now), *extra_columns)


def build_import_audit(
    delivered: DataFrame, catalog: Catalog, now: datetime, *extra_columns: str
) -> DataFrame:
    """Build one audit row per delivered element, including replays, linked to its batch's run."""
    audit_rows = delivered.withColumns(
        {
            "run_id": import_run_id(),
            "status_id": catalog.id_of(Status.TO_PROCESS),
            "created_by": F.lit(SYSTEM_USER).cast("bigint"),
        }
    )
    return audit_rows.select(
        *_audit_columns(deterministic_guid("import", *DELIVERY_KEY, "pos"), now),
        *extra_columns
    )


def build_import_run_log(
    outcomes: DataFrame, catalog: Catalog, now: datetime
) -> DataFrame:
    """Build one run log row per delivery that started a run, with the error message on failure."""
    run_code = F.col("run_code")
    status_id = F.coalesce(
        *(F.when(run_code == s.value, catalog.id_of(s)) for s in RunStatus)
    )
    return outcomes.dropna(subset="run_code").select(
        import_run_id().alias("run_id"),
        "interface_id",
        "branch_id",
        "station_id",
        status_id.alias("run_status_id"),
        F.when(run_code == RunStatus.FAILED.value, F.col("message")).alias(
            "error_message"
        ),
        F.lit(SYSTEM_USER).cast("bigint").alias("created_by"),
        timestamp_lit(now).alias("created_at"),
    )


def import_run_id() -> Column:
    """Return the deterministic id of the run under which the receiver logs a delivery."""
    return deterministic_guid("import run", *DELIVERY_KEY)


def _audit_columns(audit_id: Column, now: datetime) -> list[Column | str]:
    null_string = F.lit(None).cast("string")
    return [
        audit_id.alias("audit_id"),
        "run_id",
        "record_id",
        "status_id",
        null_string.alias("error_code_id"),
        null_string.alias("error_message"),
        "created_by",
        timestamp_lit(now).alias("created_at"),
    ]
