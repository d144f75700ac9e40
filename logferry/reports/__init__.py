"""Read-only operational reports on the replication tables."""
