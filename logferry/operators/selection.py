"""Select the records to process in a cycle."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logferry.codes import Status
from logferry.functions.records import row_key
from logferry.operators.joins import join_dimension
from logferry.operators.ordered import OrderedGroups, position
from logferry.sources.catalog import Catalog

DEFAULT_BATCH_SIZE = 200

BATCH_KEY = ("company_id", "batch_no")
AGE_ORDER = (
    "created_at",
    "origin_seq",
    "record_id",
)  # Sort order for selecting records.
DELIVERY_ORDER = ("origin_seq", "record_id")  # Sort order for sending records.


@dataclass(frozen=True)
class Quota:
    """Per-company limits on the records selected in a cycle.

    Attributes:
        batch_size: Records per batch. With `limits`, the maximum batch size for any company.
        company_id: If set, process only this company.
        limits: A `batch_size` per `company_id`. Unlisted companies and those with 0 are skipped.
        drain: Split the whole backlog into consecutive batches instead of selecting only the first.
        ignore_case: Compare row keys case-insensitively, as some databases do.
    """

    batch_size: int = DEFAULT_BATCH_SIZE
    company_id: int | None = None
    limits: DataFrame | None = None
    drain: bool = False
    ignore_case: bool = False

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError(f"batch_size must be positive, not {self.batch_size}")

    @property
    def takes_all(self) -> bool:
        """Whether the whole backlog of every company is selected."""
        return self.drain and self.company_id is None and self.limits is None


def filter_by_status(
    records: DataFrame, catalog: Catalog, *statuses: Status
) -> DataFrame:
    return records.filter(catalog.matches("status_id", *statuses))


def with_company_id(
    records: DataFrame,
    branches: DataFrame,
    company_id: int | None = None,
    salt_by: str | None = "record_id",
) -> DataFrame:
    """Add each record's `company_id`, dropping records whose branch is unknown or unassigned.

    See `join_dimension` for `salt_by`.
    """
    company = F.col("company_id")
    company_filter = (
        company.isNotNull() if company_id is None else company == company_id
    )
    return join_dimension(
        records, branches.filter(company_filter), "branch_id", salt_by
    )


def with_business_key(records: DataFrame, branches: DataFrame) -> DataFrame:
    """Add `company_id` and `row_key`, dropping records with an incomplete business key."""
    keyed = records.withColumn("row_key", row_key()).dropna(
        subset=["table_id", "row_key"]
    )
    return with_company_id(keyed, branches)


def rank_by_age(records: DataFrame) -> DataFrame:
    """Add `age_rank`, each record's zero-based rank within its company, oldest first."""
    return OrderedGroups.of(records, ["company_id"], AGE_ORDER).scan(
        age_rank=position()
    )


def select_oldest_records(
    records: DataFrame, branches: DataFrame, quota: Quota
) -> DataFrame:
    """Return each company's oldest records, adding `company_id`, `batch_size` and `batch_no`."""
    batch_size = F.lit(quota.batch_size)
    if quota.limits is not None:
        branches = branches.join(
            quota.limits.filter(F.col("batch_size") > 0), "company_id"
        )
        batch_size = F.least("batch_size", batch_size)
    backlog = with_company_id(records, branches, quota.company_id).withColumn(
        "batch_size", batch_size
    )
    if quota.drain:
        selected = rank_by_age(backlog)
    else:
        by_age = OrderedGroups.of(backlog, ["company_id"], AGE_ORDER)
        selected = by_age.head(quota.batch_size, "age_rank").filter(
            "age_rank < batch_size"
        )
    return selected.withColumn("batch_no", F.expr("age_rank div batch_size")).drop(
        "age_rank"
    )


def with_delivery_position(batches: DataFrame, *partition_cols: str) -> DataFrame:
    """Add `pos`, the zero-based delivery position within each batch and `partition_cols` value."""
    window = Window.partitionBy(*BATCH_KEY, *partition_cols).orderBy(*DELIVERY_ORDER)
    return batches.withColumn("pos", F.row_number().over(window) - 1)
