"""Column expressions for change records."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(ignore_case: bool = False) -> Column:
    """Return the primary key with trailing spaces trimmed, or null if the result is empty."""
    key = F.nullif(F.rtrim("primary_key"), F.lit(""))
    return F.lower(key) if ignore_case else key


def payload_bytes() -> Column:
    """Return the payload size in UTF-8 bytes, or 0 if the payload is null."""
    return F.coalesce(F.octet_length("payload"), F.lit(0)).cast("bigint")


def payload_digest() -> Column:
    """Return the payload's SHA-256 hash, for equality checks that avoid shuffling payloads."""
    return F.unhex(F.sha2("payload", 256))


def is_deleted() -> Column:
    """Return `is_delete`, treating null as false."""
    return F.coalesce(F.col("is_delete"), F.lit(False))
