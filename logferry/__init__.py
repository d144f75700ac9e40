"""Scalable change-log replication on Spark: export, import, handshake and link flow control."""

from logferry.codes import InterfaceType, RunStatus, Status
from logferry.operators.selection import Quota
from logferry.policy import DEPLOYED_POLICY, Policy
from logferry.sources.store import Store
from logferry.sources.tables import Tables

__all__ = [
    "DEPLOYED_POLICY",
    "InterfaceType",
    "Policy",
    "Quota",
    "RunStatus",
    "Status",
    "Store",
    "Tables",
]
