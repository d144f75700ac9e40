"""Resynchronize a damaged or restored receiver by resending as few records as possible."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.codes import Status
from logferry.functions.ids import is_set
from logferry.operators.export import encode_log
from logferry.operators.handshake import join_receiver_status
from logferry.operators.joins import split_by_keys
from logferry.operators.versions import get_row_versions
from logferry.plans import state
from logferry.plans.round_trip import import_exported_batches
from logferry.schema import BUSINESS_KEY
from logferry.sources.store import Step, Store
from logferry.sources.tables import Tables


def find_stale_rows(tables: Tables, store: Store) -> DataFrame:
    """Return the business rows whose latest sent version is missing at the receiver.

    Includes that version's `record_id` and `origin_seq`, and the receiver's highest `receiver_seq`.
    """
    current = state.load_current_tables(tables, store)
    sent = current.change_log.filter(
        ~current.catalog.matches("status_id", Status.READY)
    )
    sent_by_key, received_by_key = (
        get_row_versions(df, tables.branches).groupBy(*BUSINESS_KEY)
        for df in (sent, current.inbox)
    )
    latest_sent = sent_by_key.agg(
        F.max(F.struct("origin_seq", "record_id")).alias("newest")
    )
    latest_received = received_by_key.agg(F.max("origin_seq").alias("receiver_seq"))
    joined = latest_sent.join(latest_received, list(BUSINESS_KEY), "left")
    stale = joined.filter("receiver_seq IS NULL OR receiver_seq < newest.origin_seq")
    return stale.select(
        *BUSINESS_KEY, "newest.record_id", "newest.origin_seq", "receiver_seq"
    )


def run_repair(tables: Tables, step: Step, now: datetime) -> DataFrame:
    """Resend the latest version of each stale row and import the records in the next step.

    Statuses are not changed. Returns `repairs`, the stale rows with their `outcome`: `no_id` or
    `blocked` if the record can't be imported, otherwise `repaired`. Rows that remain stale after
    the import are written to `still_behind`.
    """
    stale = step.write("rows_behind", find_stale_rows(tables, step.past))
    failure_reason = F.when(~is_set("record_id"), "no_id").when(
        F.col("at_receiver"), "blocked"
    )
    outcome = failure_reason.otherwise("repaired")
    stale_with_status = join_receiver_status(
        stale, state.load_current_inbox(tables, step.past)
    )
    candidates, _ = split_by_keys(state.load_current_log(tables, step.past), stale)
    to_resend = candidates.join(stale, "record_id", "left_semi")
    outputs = step.write_all(
        {
            "repairs": stale_with_status.select(
                *stale.columns, outcome.alias("outcome")
            ),
            "change_bodies": encode_log(to_resend, tables.branches),
        }
    )
    import_exported_batches(tables, step, now)
    step.next.write("still_behind", find_stale_rows(tables, step.next.next.past))
    return outputs["repairs"]
