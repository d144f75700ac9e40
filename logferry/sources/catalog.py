"""The code catalog, which maps status and type GUIDs to their codes."""

from __future__ import annotations

from collections.abc import Iterable
from enum import IntEnum

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from logferry.codes import CATALOG_KINDS, Status

MAX_SETTINGS_ROWS = 10_000


def collect_settings(df: DataFrame, table_name: str) -> list[Row]:
    """Collect a small settings table to the driver, raising if it exceeds `MAX_SETTINGS_ROWS`."""
    rows = df.limit(MAX_SETTINGS_ROWS + 1).collect()
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"{table_name} holds settings and must not exceed {MAX_SETTINGS_ROWS} rows"
        )
    return rows


def get_first_label(lang: str) -> Column:
    """Return a catalog row's first label in the given language, or null if there is none."""
    return F.get(F.filter("labels", lambda entry: entry["lang"] == lang), 0)["label"]


class Catalog:
    """Maps between codes and GUIDs using literals instead of joins.

    This allows predicate pushdown of status filters to the Parquet or JDBC scan. A code missing
    from the catalog matches nothing and is written as null.
    """

    def __init__(self, entries: Iterable[tuple[str, int, str]]) -> None:
        """Build the catalog from (kind, code, guid) tuples."""
        self._entries = sorted(entries)

    @classmethod
    def read(cls, code_catalog: DataFrame) -> Catalog:
        supported_entries = code_catalog.filter(
            F.col("kind").isin(*CATALOG_KINDS.values())
        )
        return cls(
            collect_settings(
                supported_entries.select("kind", "code", "code_id"), "code_catalog"
            )
        )

    def guids(self, *codes: IntEnum) -> list[str]:
        lookup_keys = {(CATALOG_KINDS[type(code)], code.value) for code in codes}
        return [
            guid for kind, code, guid in self._entries if (kind, code) in lookup_keys
        ]

    def id_of(self, code: IntEnum) -> Column:
        """Return the GUID of a code as a literal column."""
        return F.lit(next(iter(self.guids(code)), None)).cast("string")

    def matches(self, column: str, *codes: IntEnum) -> Column:
        """Return whether the GUID in `column` maps to one of `codes`. The result is never null."""
        value = F.col(column)
        return value.isNotNull() & value.isin(self.guids(*codes))

    def code_of(self, column: str, enum_type: type[IntEnum] = Status) -> Column:
        """Return the code for the GUID in `column`, or null if it is unknown."""
        value = F.col(column)
        result = F.when(F.lit(False), F.lit(None).cast("int"))
        for kind, code, guid in self._entries:
            if kind == CATALOG_KINDS[enum_type]:
                result = result.when(value == guid, code)
        return result
