"""Numeric codes for the status and type GUIDs in the code catalog."""

from enum import IntEnum


class Status(IntEnum):
    """Replication status of a change record."""

    READY = 1
    SENT = 2
    SYNCHRONIZED = 3
    SEND_ERROR = 4
    TO_PROCESS = 5  # On the sender: reported missing by the receiver.
    PROCESSED = 6  # On the sender, also means superseded by a newer version.
    RECEIVE_ERROR = 7
    PROCESS_ERROR = 8
    CLAIMED = 9


class RunStatus(IntEnum):
    """Outcome of an interface run."""

    FAILED = 0
    IN_PROGRESS = 1
    SUCCESS = 2
    NO_DATA = 3


class InterfaceType(IntEnum):
    """Interface types used by replication."""

    SYNCHRONIZATION = 4


class ImportResult(IntEnum):
    """Result that the receiver returns to a sender for a delivery. These codes have no GUID."""

    INVALID = 0
    ACCEPTED = 1
    FAILED = 2


# Maps each enum to its `kind` value in the code catalog.
CATALOG_KINDS = {
    Status: "record_status",
    RunStatus: "run_status",
    InterfaceType: "interface_type",
}

# Statuses that need no further action from the sender.
SETTLED_STATUSES = (Status.SENT, Status.SYNCHRONIZED, Status.PROCESSED)

# Terminal statuses on the receiver, covering both success and failure.
FINAL_STATUSES = (
    Status.SYNCHRONIZED,
    Status.PROCESSED,
    Status.RECEIVE_ERROR,
    Status.PROCESS_ERROR,
)
