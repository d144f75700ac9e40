"""Consistency checks between sender and receiver that transfer only a compact summary."""

from pyspark.sql import DataFrame

from logferry.codes import Status
from logferry.operators import id_summary
from logferry.operators.selection import filter_by_status
from logferry.reports.consistency import compare_digests, compute_table_digests
from logferry.sources.store import Step
from logferry.sources.tables import Tables


def check_replicas(tables: Tables, step: Step) -> DataFrame:
    """Write `sender_digests` and `receiver_digests`, computed independently, and compare them.

    Unsent changes are excluded because the receiver can't have them yet.
    """
    sent = tables.change_log.filter(~tables.catalog.matches("status_id", Status.READY))
    digests = step.write_all(
        {
            "sender_digests": compute_table_digests(sent, tables.branches),
            "receiver_digests": compute_table_digests(tables.inbox, tables.branches),
        }
    )
    return compare_digests(digests["sender_digests"], digests["receiver_digests"])


def summarize_inbox(tables: Tables, step: Step) -> DataFrame:
    """Write the receiver's `inbox_summary` and `inbox_summary_size`, and return the summary."""
    summary = step.write("inbox_summary", id_summary.summarize_ids(tables.inbox))
    step.write("inbox_summary_size", id_summary.compute_summary_size(summary))
    return summary


def find_undelivered_records(tables: Tables, summary: DataFrame) -> DataFrame:
    """Return the senders' sent records that are definitely absent from the receiver's summary."""
    catalog = tables.catalog
    sent = filter_by_status(
        tables.change_log, catalog, Status.SENT, Status.TO_PROCESS, Status.CLAIMED
    ).select(
        "record_id", "branch_id", catalog.code_of("status_id").alias("status_code")
    )
    return id_summary.filter_definitely_absent(sent, summary)
