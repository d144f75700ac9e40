"""Write-once storage for job outputs, laid out as Parquet directories `ROOT/TABLE/step=N`.

Every job run and every streaming micro-batch is one numbered step. A step reads state from earlier
steps only, and each output directory is committed atomically. Retries are therefore idempotent:
rerunning an interrupted step skips the committed outputs, writes the rest, and gives the same
result as an uninterrupted run. Nothing is ever overwritten or deleted.

Like a streaming checkpoint, this requires a file system with atomic renames and a single writer.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logferry.frames import first_per_key, union_all
from logferry.session import run_concurrently
from logferry.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

# Number of steps after which an upsert table is snapshotted or an append-only table is compacted.
STEPS_PER_SNAPSHOT = 20

_WRITE_STEP_COLUMN = "written_in_step"
# Tables with these columns make up most of a store, and Zstandard roughly halves their GUIDs and
# JSON. Narrow tables keep the session's codec, as file size determines whether they are broadcast.
_LARGE_COLUMNS = frozenset(["body", "payload", "audit_id"])


@dataclass(frozen=True)
class Store:
    """Job outputs under `root`, optionally limited to steps strictly between `after` and `until`."""

    spark: SparkSession
    root: str
    until: int | None = None
    after: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Store:
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, purpose))

    def step(self, number: int) -> Step:
        return Step(self, number)

    def steps(self, table: str) -> list[int]:
        """Return the numbers of the steps that wrote to a table, in ascending order."""
        step_numbers = _list_step_numbers(self.spark, f"{self.root}/{table}")
        later_steps = (n for n in step_numbers if self.after is None or n > self.after)
        return sorted(n for n in later_steps if self.until is None or n < self.until)

    def appended(
        self, table: str, schema: StructType | None = None
    ) -> DataFrame | None:
        """Read an append-only table with a `step` column, or return None if it was never written.

        A partitioned table requires `schema`, because it has no files to infer it from while empty.
        """
        (_, uncompacted_steps), *compacted_levels = self._unpacked(table)
        compacted_dfs = (
            self._read(name, steps) for name, steps in compacted_levels if steps
        )
        dfs = [
            df.drop("step").withColumnRenamed(_WRITE_STEP_COLUMN, "step")
            for df in compacted_dfs
        ]
        if uncompacted_steps:
            dfs.insert(0, self._read(table, uncompacted_steps, schema))
        return union_all(dfs) if dfs else None

    def latest(self, table: str) -> DataFrame | None:
        """Read the output of the last step that wrote the table, or return None if none did."""
        steps = self.steps(table)
        return self.step(steps[-1]).read(table) if steps else None

    def merged(self, table: str, keys: Sequence[str]) -> DataFrame | None:
        """Read the current state of an upsert table, keeping the latest step's row for each key."""
        snapshot_steps, delta_steps = self.since_snapshot(table)
        if not snapshot_steps and not delta_steps:
            return None
        df = self._upserts(table, snapshot_steps, delta_steps)
        if len(snapshot_steps) + len(delta_steps) > 1:
            df = first_per_key(df, keys, [F.desc("step")])
        return df.drop("step")

    def unmerged(self, table: str) -> DataFrame:
        """Read an existing upsert table without a shuffle; may include superseded rows."""
        return self._upserts(table, *self.since_snapshot(table)).drop("step")

    def since_snapshot(self, table: str) -> tuple[list[int], list[int]]:
        """Return the step of a table's latest snapshot, if any, and the delta steps after it."""
        snapshot_steps = self.steps(_snapshot_table_name(table))[-1:]
        return snapshot_steps, [
            n for n in self.steps(table) if not snapshot_steps or n > snapshot_steps[0]
        ]

    def _upserts(
        self, table: str, snapshot_steps: Sequence[int], delta_steps: Sequence[int]
    ) -> DataFrame:
        dfs = [
            self._read(_snapshot_table_name(table), snapshot_steps),
            self._read(table, delta_steps),
        ]
        return union_all(df for df in dfs if df is not None)

    def _unpacked(self, table: str) -> list[tuple[str, list[int]]]:
        """Return the table name and uncompacted steps of each compaction level, base table first."""
        levels, steps = [], self.steps(table)
        while True:
            compaction_steps = (
                self.steps(_compacted_table_name(table))
                if len(steps) >= STEPS_PER_SNAPSHOT
                else []
            )
            levels.append(
                (
                    table,
                    [
                        n
                        for n in steps
                        if not compaction_steps or not 0 <= n <= compaction_steps[-1]
                    ],
                )
            )
            if not compaction_steps:
                return levels
            table, steps = _compacted_table_name(table), compaction_steps

    def _read(
        self, table: str, steps: Sequence[int], schema: StructType | None = None
    ) -> DataFrame | None:
        if not steps:
            return None
        paths = [self.step(n).folder(table) for n in steps]
        df = self.spark.read.load(
            paths, "parquet", schema, basePath=f"{self.root}/{table}"
        )
        return df.withColumn("step", F.col("step").cast("bigint"))


@dataclass(frozen=True)
class Step:
    """One run of a job against a store."""

    store: Store
    number: int

    @property
    def past(self) -> Store:
        """A view of the store before this step, excluding output from earlier attempts at it."""
        return replace(self.store, until=self.number)

    @property
    def next(self) -> Step:
        return self.store.step(self.number + 1)

    def folder(self, table: str) -> str:
        return f"{self.store.root}/{table}/step={self.number}"

    def wrote(self, table: str) -> bool:
        fs, path = _resolve_hadoop_path(self.store.spark, self.folder(table))
        return fs.exists(path)

    def reserve(self, job_name: str) -> None:
        """Reserve this step for a job, so that no other job mistakes the outputs for its own."""
        fs, marker_path = _resolve_hadoop_path(
            self.store.spark, f"{self.folder('jobs')}/{job_name}"
        )
        if self.wrote("jobs") and not fs.exists(marker_path):
            raise ValueError(
                f"Step {self.number} of {self.store.root} belongs to another job"
            )
        fs.mkdirs(marker_path)

    def read(self, table: str) -> DataFrame:
        return self.store.spark.read.parquet(self.folder(table))

    def write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `rows` unless this step already committed the table, and return the stored data."""
        codec = None if _LARGE_COLUMNS.isdisjoint(rows.columns) else "zstd"
        self.save(
            table,
            partial(rows.write.partitionBy(*partition_by).parquet, compression=codec),
        )
        return self.store.spark.read.schema(rows.schema).parquet(self.folder(table))

    def save(self, table: str, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` on a staging path and commit the result, unless already committed."""
        if self.wrote(table):
            logger.info("Keeping %s from an earlier run", self.folder(table))
            return
        staging_path = f"{self.store.root}/drafts/{table}-{uuid4().hex}"
        write_fn(staging_path)
        _commit_by_rename(self.store.spark, staging_path, self.folder(table))
        logger.info("Wrote %s", self.folder(table))

    def write_all(self, outputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently, in no guaranteed order."""
        write_tasks = (partial(self.write, table, df) for table, df in outputs.items())
        return dict(zip(outputs, run_concurrently(self.store.spark, *write_tasks)))

    def upsert(self, table: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Write rows that supersede earlier rows with the same keys; see `Store.merged`."""
        written_df = self.write(table, rows)
        self.snapshot_if_due(table, keys)
        return written_df

    def snapshot_if_due(self, table: str, keys: Sequence[str]) -> None:
        """Snapshot an upsert table once enough deltas have accumulated, to keep reads fast."""
        current_store = self.next.past
        if len(current_store.since_snapshot(table)[1]) >= STEPS_PER_SNAPSHOT:
            self.write(_snapshot_table_name(table), current_store.merged(table, keys))

    def pack_if_due(self, table: str) -> None:
        """Compact an append-only table's accumulated steps into one directory, to keep reads fast.

        Compaction is tiered, so the number of directories to read is logarithmic in the step count.
        The store's initial data, written before step 0, is never compacted.
        """
        level_table = table
        while True:
            steps = [n for n in self.next.past._unpacked(level_table)[0][1] if n >= 0]
            if len(steps) < STEPS_PER_SNAPSHOT:
                return
            df = self.store._read(level_table, steps)
            compacted_df = (
                df.withColumnRenamed("step", _WRITE_STEP_COLUMN)
                if level_table == table
                else df.drop("step")
            )
            level_table = _compacted_table_name(level_table)
            self.write(level_table, compacted_df)


def _compacted_table_name(table: str) -> str:
    return f"{table}_packed"


def _snapshot_table_name(table: str) -> str:
    return f"{table}_snapshot"


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _list_step_numbers(spark: SparkSession, location: str) -> list[int]:
    """List a table directory's steps, fetched as one string to avoid a Py4J call per entry."""
    fs, table_path = _resolve_hadoop_path(spark, location)
    if not fs.exists(table_path):
        return []
    apache = spark._jvm.org.apache
    paths = apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(table_path))
    listing = apache.commons.lang3.ArrayUtils.toString(paths)
    return [int(number) for number in re.findall(r"/step=(-?\d+)[,}]", listing)]


def _commit_by_rename(spark: SparkSession, draft: str, location: str) -> None:
    fs, target_path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, draft)[1], target_path
    ):
        raise OSError(
            f"Could not publish {location}; is another job writing to this store?"
        )
