"""The input tables of a deployment, read with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from logferry.schema import schema_of
from logferry.sources.catalog import Catalog


def _table_property(name: str) -> property:
    return property(lambda tables: tables.read(name))


class Tables:
    """Access to the input tables by name, independent of where they are stored.

    Every access rereads the table, so a long-running stream sees the files that exist at that time.
    `as_of_step` is set if the change log and catalog already reflect a store's steps up to that one.
    """

    change_log = _table_property("change_log")
    inbox = _table_property("inbox")
    change_batches = _table_property("change_batches")
    ack_batches = _table_property("ack_batches")
    run_log = _table_property("run_log")
    record_audit = _table_property("record_audit")
    link_probes = _table_property("link_probes")
    link_transmissions = _table_property("link_transmissions")
    branches = _table_property("branches")
    interfaces = _table_property("interfaces")
    code_catalog = _table_property("code_catalog")
    link_policies = _table_property("link_policies")

    def __init__(
        self,
        spark: SparkSession,
        read_fn: Callable[[str], DataFrame],
        as_of_step: int | None = None,
    ) -> None:
        self.spark = spark
        self.read = read_fn
        self.as_of_step = as_of_step

    @classmethod
    def from_folder(
        cls, spark: SparkSession, base_path: str, **path_overrides: str
    ) -> Tables:
        """Read tables from `base_path/NAME.parquet`, unless overridden in `path_overrides`."""

        def read_table(name: str) -> DataFrame:
            path = path_overrides.get(name, f"{base_path}/{name}.parquet")
            schema = schema_of(name)
            df = spark.read.schema(schema).parquet(path)
            # Partition discovery can add columns or move them to the end.
            return df if df.columns == schema.names else df.select(schema.names)

        return cls(spark, read_table)

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Tables:
        return source if isinstance(source, Tables) else cls.from_folder(spark, source)

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""

        def read_table(name: str) -> DataFrame:
            return overrides[name] if name in overrides else self.read(name)

        return Tables(
            self.spark,
            read_table,
            None if "change_log" in overrides else self.as_of_step,
        )

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog.read(self.code_catalog)


# Query input: the path to a directory of Parquet tables, or a `Tables` instance.
Source = str | Tables
