"""Run a replication job, a stream or a report.

Give each run against a store an increasing --step. To resume after an interruption, rerun the step.
"""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property, partial
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from logferry.codes import Status
from logferry.operators.handshake import ANSWER, QUESTION, filter_by_kind
from logferry.operators.selection import DEFAULT_BATCH_SIZE, Quota
from logferry.plans import (
    catch_up,
    database,
    export,
    handshake,
    ingest,
    links,
    maintenance,
    senders,
)
from logferry.plans.daily import STEPS_PER_DAY, run_daily
from logferry.plans.repair import run_repair
from logferry.plans.round_trip import STEPS_PER_ROUND, run_resend, run_round_trip
from logferry.plans.state import load_current_tables
from logferry.plans.transfer import deliver_batches
from logferry.policy import DEPLOYED_POLICY, Policy
from logferry.queries.common import PERIOD_DAYS, get_date_range_args
from logferry.queries.lookup import discover_queries
from logferry.session import build_session
from logferry.sources.database import Database
from logferry.sources.store import Step, Store
from logferry.sources.tables import Tables
from logferry.streaming import links as link_streams
from logferry.streaming import monitors, replication, service
from logferry.streaming.runner import keep_running, read_file_stream


def _read_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


_OPTIONS = {
    "tables": {
        "required": True,
        "help": "folder with the input tables as NAME.parquet",
    },
    "inbox": {
        "help": "read the inbox from here instead, such as an importing store's STORE/inbox"
    },
    "store": {
        "required": True,
        "help": "folder for the outputs and the state between runs",
    },
    "step": {
        "type": int,
        "required": True,
        "help": "number of this run against the store",
    },
    "batch-size": {
        "type": int,
        "default": DEFAULT_BATCH_SIZE,
        "help": "records per batch",
    },
    "company": {"type": int, "help": "work for this company alone"},
    "drain": {
        "action": "store_true",
        "help": "take the whole backlog, not one batch per company",
    },
    "ignore-case": {
        "action": "store_true",
        "help": "compact keys that differ only in case",
    },
    "now": {
        "type": datetime.fromisoformat,
        "help": "the job's clock, if not the present",
    },
    "days": {
        "type": int,
        "default": PERIOD_DAYS,
        "help": "whole days in a query's period",
    },
    "resend": {"action": "store_true", "help": "send records that never arrived again"},
    "policy": {"type": _read_json_file, "help": "JSON file with controller settings"},
    "landing": {"required": True, "help": "folder in which the input files land"},
    "after": {
        "type": int,
        "default": 0,
        "help": "highest batch_id that the receiver has used",
    },
    "sender-name": {
        "help": "this sender's unique name, if not the folder of its store"
    },
    "export-ticks": {
        "type": int,
        "default": 1,
        "help": "triggers from one export to the next",
    },
    "handshake-ticks": {
        "type": int,
        "default": 1,
        "help": "triggers between two handshakes",
    },
    "every": {
        "help": "trigger interval, such as '1 minute'; without it, stop when caught up"
    },
    "retention-days": {"type": float, "default": maintenance.DEFAULT_RETENTION.days},
    "format": {"choices": ["json", "csv", "parquet", "orc"], "default": "json"},
    "read-options": {
        "type": json.loads,
        "help": "Spark read options, as a JSON object",
    },
    "sender": {
        "type": _read_json_file,
        "required": True,
        "help": "JSON file with url and properties",
    },
    "central": {
        "type": _read_json_file,
        "required": True,
        "help": "JSON file with url and properties",
    },
    "name": {
        "required": True,
        "choices": sorted(discover_queries()),
        "metavar": "QUERY",
    },
    "out": {"required": True, "help": "new folder for the result, as Parquet"},
}
_JOB_OPTIONS = ("tables", "inbox", "store", "step")
_QUOTA_OPTIONS = ("batch-size", "company", "drain", "ignore-case")
_STREAM_OPTIONS = ("store", "landing", "every")
_TELEMETRY_TABLES = ("link_probes", "link_transmissions")


@dataclass
class CommandContext:
    """Builds library objects from a command's parsed arguments."""

    spark: SparkSession
    args: Namespace

    @cached_property
    def tables(self) -> Tables:
        path_overrides = (
            {"inbox": self.args.inbox} if getattr(self.args, "inbox", None) else {}
        )
        return Tables.from_folder(self.spark, self.args.tables, **path_overrides)

    @property
    def store(self) -> Store:
        return Store(self.spark, self.args.store)

    @property
    def step(self) -> Step:
        return self.store.step(self.args.step)

    @property
    def landing(self) -> Store:
        return Store(self.spark, self.args.landing)

    @property
    def sender_name(self) -> str:
        return self.args.sender_name or self.args.store

    @property
    def quota(self) -> Quota:
        args = self.args
        return Quota(
            args.batch_size,
            args.company,
            drain=args.drain,
            ignore_case=args.ignore_case,
        )

    @property
    def now(self) -> datetime:
        return self.args.now or datetime.now()

    @property
    def missing(self) -> Status:
        return Status.READY if self.args.resend else Status.TO_PROCESS

    @property
    def policy(self) -> Policy:
        settings = self.args.policy
        return DEPLOYED_POLICY if settings is None else Policy(**settings)

    def landed(self, table: str) -> DataFrame:
        return Tables.from_folder(self.spark, "", **{table: self.args.landing}).read(
            table
        )

    def query(self) -> DataFrame:
        """Build the named query as of `now`, using the store's current tables if one is given."""
        query = discover_queries()[self.args.name]
        tables = (
            load_current_tables(self.tables, self.store)
            if self.args.store
            else self.tables
        )
        date_args = get_date_range_args(self.now, self.args.days)
        accepted_params = date_args.keys() & signature(query).parameters.keys()
        return query(
            self.spark, tables, **{name: date_args[name] for name in accepted_params}
        )

    def stream(self, start_fn: Callable, *sources: str, **kwargs: object) -> None:
        """Stream from the landing folder, or from one subfolder per source if there are several."""
        landing = self.args.landing
        streams = [
            read_file_stream(
                self.spark,
                source,
                f"{landing}/{source}" if len(sources) > 1 else landing,
            )
            for source in sources
        ]
        keep_running(
            partial(start_fn, *streams, self.store, every=self.args.every, **kwargs)
        )


@dataclass(frozen=True)
class Command:
    help: str
    options: Sequence[str]
    run: Callable[[CommandContext], object]
    n_steps: int = 1  # Number of steps to reserve, if the command accepts --step.
    optional: Sequence[
        str
    ] = ()  # Options that other commands require, but this one doesn't.


COMMANDS = {
    "export": Command(
        "ship each company's oldest unsent changes",
        [*_JOB_OPTIONS, *_QUOTA_OPTIONS, "now"],
        lambda ctx: export.run_export(ctx.tables, ctx.step, ctx.quota, ctx.now),
    ),
    "import": Command(
        "append the landed deliveries to the inbox",
        [*_JOB_OPTIONS, "landing", "now"],
        lambda ctx: ingest.run_import(
            ctx.tables, ctx.step, ctx.landed("change_batches"), ctx.now
        ),
    ),
    "handshake": Command(
        "confirm unconfirmed records straight from the inbox",
        [*_JOB_OPTIONS, *_QUOTA_OPTIONS, "resend"],
        lambda ctx: handshake.run_handshake(
            ctx.tables, ctx.step, ctx.quota, ctx.missing
        ),
    ),
    "ask": Command(
        "write the senders' handshake questions",
        [*_JOB_OPTIONS, *_QUOTA_OPTIONS],
        lambda ctx: handshake.ask_questions(ctx.tables, ctx.step, ctx.quota),
    ),
    "answer": Command(
        "answer the landed handshake questions",
        [*_JOB_OPTIONS, "landing", "resend"],
        lambda ctx: handshake.answer_questions(
            ctx.tables,
            ctx.step,
            filter_by_kind(ctx.landed("ack_batches"), QUESTION),
            ctx.missing,
        ),
    ),
    "apply": Command(
        "apply the landed handshake answers",
        [*_JOB_OPTIONS, "landing"],
        lambda ctx: handshake.apply_answers(
            ctx.tables, ctx.step, filter_by_kind(ctx.landed("ack_batches"), ANSWER)
        ),
    ),
    "deliver": Command(
        "copy a step's bodies to LANDING/change_batches and LANDING/ack_batches",
        ["store", "step", "landing", "sender-name", "after", "now"],
        lambda ctx: deliver_batches(
            ctx.step, ctx.landing, ctx.now, ctx.args.after, ctx.args.sender_name
        ),
        n_steps=0,
    ),
    "send": Command(
        "as one of several senders, deliver the backlog and ask; takes two step numbers",
        [*_JOB_OPTIONS, "landing", "sender-name", "batch-size", "now"],
        lambda ctx: senders.send_backlog(
            ctx.tables,
            ctx.step,
            ctx.landing,
            ctx.sender_name,
            ctx.now,
            ctx.args.batch_size,
        ),
        n_steps=2,
    ),
    "serve": Command(
        "import from all senders and answer each; takes two step numbers",
        [*_JOB_OPTIONS, "landing", "now", "resend"],
        lambda ctx: senders.process_sender_requests(
            ctx.tables, ctx.step, ctx.landing, ctx.now, ctx.missing
        ),
        n_steps=2,
    ),
    "collect": Command(
        "as one of several senders, apply the receiver's replies",
        [*_JOB_OPTIONS, "landing", "sender-name"],
        lambda ctx: senders.collect_replies(
            ctx.tables, ctx.step, ctx.landing, ctx.sender_name
        ),
    ),
    "resend": Command(
        "make lost records ready by a handshake, then export; takes two step numbers",
        [*_JOB_OPTIONS, *_QUOTA_OPTIONS, "now"],
        lambda ctx: run_resend(ctx.tables, ctx.step, ctx.quota, ctx.now),
        n_steps=2,
    ),
    "repair": Command(
        "resend the rows on which the receiver is behind; takes two step numbers",
        [*_JOB_OPTIONS, "now"],
        lambda ctx: run_repair(ctx.tables, ctx.step, ctx.now),
        n_steps=2,
    ),
    "daily": Command(
        "seed, import, apply, requeue, archive and replicate; takes eight step numbers",
        [*_JOB_OPTIONS, *_QUOTA_OPTIONS, "now", "retention-days"],
        lambda ctx: run_daily(
            ctx.tables, ctx.step, ctx.now, timedelta(ctx.args.retention_days), ctx.quota
        ),
        n_steps=STEPS_PER_DAY,
    ),
    "round-trip": Command(
        "export, import and confirm; takes three step numbers",
        [*_JOB_OPTIONS, *_QUOTA_OPTIONS, "now", "resend"],
        lambda ctx: run_round_trip(
            ctx.tables, ctx.step, ctx.quota, ctx.now, ctx.missing
        ),
        n_steps=STEPS_PER_ROUND,
    ),
    "catch-up": Command(
        "replicate and resend until nothing is left to do",
        [*_JOB_OPTIONS, "batch-size"],
        lambda ctx: catch_up.run_catch_up(ctx.tables, ctx.step, ctx.args.batch_size),
    ),
    "sync-databases": Command(
        "export, import and confirm between two SQL databases",
        ["sender", "central", "store", "step", *_QUOTA_OPTIONS, "now", "resend"],
        lambda ctx: database.sync_databases(
            Database(ctx.spark, **ctx.args.sender),
            Database(ctx.spark, **ctx.args.central),
            ctx.step,
            ctx.quota,
            ctx.now,
            ctx.missing,
        ),
    ),
    "link-states": Command(
        "bring every link's controller state up to date",
        [*_JOB_OPTIONS, "policy"],
        lambda ctx: links.update_link_states(
            ctx.step, links.load_telemetry(ctx.tables), ctx.policy
        ),
    ),
    "adaptive-export": Command(
        "export as much as each company's link allows",
        [*_JOB_OPTIONS, "now", "policy"],
        lambda ctx: links.run_adaptive_export(
            ctx.tables, ctx.step, ctx.now, ctx.policy
        ),
    ),
    "adaptive-handshake": Command(
        "confirm as much as each company's link allows",
        [*_JOB_OPTIONS, "policy", "resend"],
        lambda ctx: links.run_adaptive_handshake(
            ctx.tables, ctx.step, ctx.policy, ctx.missing
        ),
    ),
    "requeue": Command(
        "make lost records ready to send again",
        _JOB_OPTIONS,
        lambda ctx: maintenance.requeue_lost(ctx.tables, ctx.step),
    ),
    "archive": Command(
        "move old, settled records into the archive",
        [*_JOB_OPTIONS, "now", "retention-days"],
        lambda ctx: maintenance.archive_settled_records(
            ctx.tables, ctx.step, ctx.now, timedelta(days=ctx.args.retention_days)
        ),
    ),
    "merge": Command(
        "upsert received changes into the table of current rows",
        _JOB_OPTIONS,
        lambda ctx: maintenance.merge_received_records(ctx.tables, ctx.step),
    ),
    "seed": Command(
        "add the statuses that the code catalog lacks",
        _JOB_OPTIONS,
        lambda ctx: maintenance.seed_catalog(ctx.tables, ctx.step),
    ),
    "load-dump": Command(
        "load dumps of the senders' change tables",
        ["store", "step", "landing", "format", "read-options"],
        lambda ctx: ingest.load_dump(
            ctx.step, ctx.args.format, ctx.args.landing, ctx.args.read_options
        ),
    ),
    "stream-export": Command(
        "ship changes as they land",
        [*_STREAM_OPTIONS, "tables", "batch-size"],
        lambda ctx: ctx.stream(
            replication.start_export,
            "change_log",
            tables=ctx.tables,
            batch_size=ctx.args.batch_size,
        ),
    ),
    "stream-import": Command(
        "import deliveries as they land",
        [*_STREAM_OPTIONS, "tables"],
        lambda ctx: ctx.stream(
            replication.start_import, "change_batches", tables=ctx.tables
        ),
    ),
    "stream-handshake": Command(
        "answer handshake questions as they land",
        [*_STREAM_OPTIONS, "tables", "inbox", "resend"],
        lambda ctx: ctx.stream(
            replication.start_handshake,
            "ack_batches",
            tables=ctx.tables,
            missing=ctx.missing,
        ),
    ),
    "stream-apply": Command(
        "apply handshake answers as they land",
        [*_STREAM_OPTIONS, "tables"],
        lambda ctx: ctx.stream(
            replication.start_apply_answers, "ack_batches", tables=ctx.tables
        ),
    ),
    "stream-current-rows": Command(
        "keep the newest version of every business row current",
        [*_STREAM_OPTIONS, "tables"],
        lambda ctx: ctx.stream(
            replication.start_current_rows, "inbox", tables=ctx.tables
        ),
    ),
    "stream-run-health": Command(
        "keep hourly counts of synchronization runs current",
        [*_STREAM_OPTIONS, "tables"],
        lambda ctx: ctx.stream(monitors.start_run_health, "run_log", tables=ctx.tables),
    ),
    "stream-delivery-watch": Command(
        "flag exports whose records don't arrive in time",
        [*_STREAM_OPTIONS, "tables"],
        lambda ctx: ctx.stream(
            monitors.start_delivery_watch, "record_audit", tables=ctx.tables
        ),
    ),
    "stream-link-alerts": Command(
        "alert when links go down and come back",
        _STREAM_OPTIONS,
        lambda ctx: ctx.stream(link_streams.start_link_alerts, "link_probes"),
    ),
    "stream-link-states": Command(
        "keep link states current from LANDING/link_probes and LANDING/link_transmissions",
        [*_STREAM_OPTIONS, "policy"],
        lambda ctx: ctx.stream(
            link_streams.start_link_states, *_TELEMETRY_TABLES, policy=ctx.policy
        ),
    ),
    "service": Command(
        "replicate continuously, steered by LANDING/link_probes and LANDING/link_transmissions",
        [
            *_STREAM_OPTIONS,
            "tables",
            "policy",
            "resend",
            "export-ticks",
            "handshake-ticks",
        ],
        lambda ctx: ctx.stream(
            service.start_service,
            *_TELEMETRY_TABLES,
            tables=ctx.tables,
            policy=ctx.policy,
            missing=ctx.missing,
            export_ticks=ctx.args.export_ticks,
            handshake_ticks=ctx.args.handshake_ticks,
        ),
    ),
    "query": Command(
        "write the result of a ready-made query",
        ["name", "tables", "store", "now", "days", "out"],
        lambda ctx: ctx.query().write.parquet(ctx.args.out),
        optional=["store"],
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="logferry", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.help, description=command.help
        )
        for option in command.options:
            overrides = {"required": False} if option in command.optional else {}
            subparser.add_argument(f"--{option}", **_OPTIONS[option] | overrides)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("logferry").setLevel(logging.INFO)
    command = COMMANDS[args.command]
    ctx = CommandContext(build_session(f"logferry {args.command}"), args)
    if "step" in command.options:
        for step_number in range(args.step, args.step + command.n_steps):
            ctx.store.step(step_number).reserve(args.command)
    command.run(ctx)
