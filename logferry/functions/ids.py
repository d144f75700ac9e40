"""GUID helpers. GUIDs are lowercase 8-4-4-4-12 hex strings; the nil (all-zero) GUID means unset."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NIL_GUID = "00000000-0000-0000-0000-000000000000"
GUID_PATTERN = r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"


def is_set(guid: Column | str) -> Column:
    """Return true if a GUID is neither null nor nil. The result is never null."""
    guid = F.col(guid) if isinstance(guid, str) else guid
    return guid.isNotNull() & (guid != NIL_GUID)


def nil_to_null(col_name: str) -> Column:
    return F.nullif(F.col(col_name), F.lit(NIL_GUID))


def null_to_nil(col_name: str) -> Column:
    return F.coalesce(F.col(col_name), F.lit(NIL_GUID))


def deterministic_guid(namespace: str, *parts: Column | str) -> Column:
    """Derive a GUID from a hash of the arguments, so that retries write identical rows."""
    digest = F.md5(F.concat_ws("/", F.lit(namespace), *parts))
    return F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
