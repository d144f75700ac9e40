"""Sequential pure-Python reference implementations used to validate the Spark plans."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

from logferry import Policy, Status
from logferry.functions.ids import NIL_GUID
from tests.building import code_id


def nulls_first_key(*columns: str):
    return lambda row: [(row[name] is not None, row[name]) for name in columns]


def group_by_company(
    records: Iterable[dict], branches: list[dict]
) -> dict[int, list[dict]]:
    company_by_branch = {row["branch_id"]: row["company_id"] for row in branches}
    groups = defaultdict(list)
    for row in records:
        groups[company_by_branch.get(row["branch_id"])].append(row)
    groups.pop(None, None)
    return groups


def get_business_key(row: dict) -> tuple[str, str] | None:
    key = (row["primary_key"] or "").rstrip(" ")
    return (row["table_id"], key) if row["table_id"] and key else None


def drain(
    ready_records: list[dict], branches: list[dict], batch_size: int = 200
) -> dict[str, tuple[int, int]]:
    """Return the batch number and next status code for each record that has a company."""
    assignments = {}
    for queue in group_by_company(ready_records, branches).values():
        queue.sort(key=nulls_first_key("created_at", "origin_seq", "record_id"))
        for start in range(0, len(queue), batch_size):
            batch = queue[start : start + batch_size]
            versions = [
                row
                for row in batch
                if get_business_key(row) and row["origin_seq"] is not None
            ]
            for row in batch:
                is_superseded = row in versions and any(
                    get_business_key(other) == get_business_key(row)
                    and other["origin_seq"] > row["origin_seq"]
                    for other in versions
                )
                assignments[row["record_id"]] = (
                    start // batch_size,
                    6 if is_superseded else 9,
                )
    return assignments


def simulate_until_converged(
    log: list[dict], inbox: list[dict], branches: list[dict]
) -> tuple[dict, dict, dict]:
    """Return the converged sender and receiver statuses and each record's last claim round."""
    sender_statuses = {row["record_id"]: row["status_id"] for row in log}
    receiver_statuses = {row["record_id"]: row["status_id"] for row in inbox}
    company_records = [
        row for rows in group_by_company(log, branches).values() for row in rows
    ]
    ready_id, claimed_id, to_process_id = map(
        code_id, (Status.READY, Status.CLAIMED, Status.TO_PROCESS)
    )
    claim_rounds = {}
    previous_state = None
    round_number = 0
    while (sender_statuses, receiver_statuses) != previous_state:
        previous_state = (dict(sender_statuses), dict(receiver_statuses))
        round_number = round_number + 1
        backlog = [
            row
            for row in company_records
            if sender_statuses[row["record_id"]] == ready_id
        ]
        for record_id, (_, code) in drain(backlog, branches).items():
            sender_statuses[record_id], claim_rounds[record_id] = (
                code_id(Status(code)),
                round_number,
            )
            if code == 9 and record_id != NIL_GUID:
                receiver_statuses.setdefault(record_id, to_process_id)
        for record_id in (row["record_id"] for row in company_records):
            if sender_statuses[record_id] == claimed_id and record_id != NIL_GUID:
                ack_status_id = receiver_statuses.get(record_id, ready_id)
                sender_statuses[record_id] = (
                    code_id(Status.SENT)
                    if ack_status_id == to_process_id
                    else ack_status_id
                )
    return sender_statuses, receiver_statuses, claim_rounds


def simulate_batch_sizes(
    transmissions: list[dict], policy: Policy
) -> Iterator[tuple[float, int]]:
    """Yield one link's EMA of seconds per record and its batch size after each transmission."""
    ema_seconds = -1.0
    batch_size = policy.initial_size
    for row in transmissions:
        if min(row["attempted"], row["succeeded"], row["seconds"]) > 0:
            sample = row["seconds"] / row["succeeded"]
            alpha = policy.duration_alpha
            ema_seconds = (
                sample
                if ema_seconds < 0
                else sample * alpha + ema_seconds * (1 - alpha)
            )
        if row["attempted"] > 0 and ema_seconds >= 0:
            success_rate = row["succeeded"] / row["attempted"]
            load = ema_seconds * batch_size / policy.target_seconds
            base_decrease = batch_size * (1 - policy.keep_factor)
            if success_rate < policy.ok_rate:
                batch_size -= math.ceil(
                    base_decrease * (1 + (1 - success_rate / policy.ok_rate) * 1.5)
                )
            elif load > policy.over_factor:
                batch_size -= math.ceil(base_decrease * (load / policy.over_factor))
            elif load < policy.under_factor:
                batch_size += math.ceil(
                    policy.grow_step * (policy.under_factor / load * 1.2)
                )
            batch_size = min(max(batch_size, policy.min_size), policy.max_size)
        yield ema_seconds, batch_size
