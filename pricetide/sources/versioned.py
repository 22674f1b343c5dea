"""Parquet tables with atomic commits: an interrupted write leaves either the old version or the new one.

With plain Parquet, a job cannot read and overwrite the same folder or replace several partitions
atomically. Here every write goes to a new folder, and a small commit file, written last, lists the
folders that make up each partition. A table supports one writer at a time. Spark does all reading and writing;
on a cluster with a transactional table format, replace this module with that format.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricetide.operators.latest import latest_per_key
from pricetide.sources import retention
from pricetide.sources.folders import Folder, OwnedFolder
from pricetide.sources.local import create_local_dataframe

_COMMITS_DIR = "_commits"
_PARTITION_COLUMN = "part"
_UNPARTITIONED_KEY = ""


def _commit_filename(version: int) -> str:
    return f"{version:010d}.json"


def _find_latest_commit(commits: Folder) -> dict:
    """Return the latest commit. Versions are contiguous, so a binary search avoids listing every commit file."""
    upper = 1
    while commits.has(_commit_filename(upper)):
        upper *= 2
    if upper == 1:
        return {"version": 0, "batch": None, "added": [], "partitions": {}}
    next_version = bisect(
        range(upper),
        False,
        lo=upper // 2 + 1,
        key=lambda n: not commits.has(_commit_filename(n)),
    )
    return json.loads(commits.read_text(_commit_filename(next_version - 1)))


def _get_write_folders(partitions: Mapping[str, Sequence[str]]) -> set[str]:
    """Return the top-level folders (one per write) that the partitions reference."""
    return {
        folder.partition("/")[0]
        for folders in partitions.values()
        for folder in folders
    }


class VersionedTable:
    """A versioned table at `path`, optionally partitioned by a date or integer expression over its columns.

    Writes may carry a micro-batch label for idempotency. A write whose label matches the latest
    commit's is a replay and is skipped.

    Rows are rebalanced before a partitioned write, which coalesces small partitions into one file each
    and splits skewed ones across tasks. Pass `rebalance=False` if the input is already distributed that way.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
        max_folders: int = 32,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._partition = partition
        self._max_folders = max_folders
        self._rebalance = rebalance
        self._commits = Folder(spark, f"{self.path}/{_COMMITS_DIR}")
        self._definition: dict = {"schema": schema}

    def _head(self) -> dict:
        return _find_latest_commit(self._commits)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{folder}" for folder in folders]
        )

    def _folders(self, partitions: Iterable[str] | None) -> list[list[str]]:
        manifest = self._head()["partitions"]
        return [
            manifest[name]
            for name in (manifest if partitions is None else set(partitions))
            if name in manifest
        ]

    def _write(self, df: DataFrame, folder: str) -> dict[str, str]:
        df = df.select(self.columns)
        if self._partition is None:
            df.write.parquet(f"{self.path}/{folder}")
            return {_UNPARTITIONED_KEY: folder}
        df = df.withColumn(_PARTITION_COLUMN, self._partition)
        output_df = df.hint("rebalance", _PARTITION_COLUMN) if self._rebalance else df
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.path}/{folder}")
        names = Folder(self.spark, f"{self.path}/{folder}").names()
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in names
        }

    def _commit(
        self,
        head: dict,
        df: DataFrame,
        dropped_partitions: Iterable[str],
        batch: str | None,
    ) -> dict:
        version = head["version"] + 1
        write_folder = f"{version:010d}-{uuid.uuid4().hex}"
        added_folders = self._write(df, write_folder)
        dropped_partitions = set(dropped_partitions)
        manifest = {
            name: folders
            for name, folders in head["partitions"].items()
            if name not in dropped_partitions
        }
        manifest |= {
            name: [*manifest.get(name, []), folder]
            for name, folder in added_folders.items()
        }
        commit = {
            "version": version,
            "batch": batch,
            "added": list(added_folders.values()),
            "partitions": manifest,
        }
        self._commits.write_new(
            _commit_filename(version),
            json.dumps(commit | {"definition": self._definition}),
        )
        retention.mark_written(OwnedFolder(self.spark, f"{self.path}/{write_folder}"))
        superseded = (
            _get_write_folders(head["partitions"]) | {write_folder}
        ) - _get_write_folders(manifest)
        retention.mark_superseded(f"{self.path}/{name}" for name in superseded)
        return commit

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._commits.has(_commit_filename(1))

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._head()["version"]

    def last_batch(self) -> str | None:
        """Return the batch label of the latest commit."""
        return self._head()["batch"]

    def partitions(self) -> list[str]:
        """List the partitions that contain rows."""
        return sorted(self._head()["partitions"])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of `df`: one per day or tick, regardless of row count."""
        if self._partition is None:
            return [_UNPARTITIONED_KEY]
        values = df.select(self._partition.alias(_PARTITION_COLUMN)).distinct()
        return sorted(
            row[0]
            for row in values.select(values[_PARTITION_COLUMN].cast("string")).collect()
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits do not change the result."""
        return self._scan(
            [folder for folders in self._folders(partitions) for folder in folders]
        )

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table with `df` if it does not exist yet."""
        if not self.exists():
            self.replace(df)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        batch: str | None = None,
    ) -> None:
        """Drop the given partitions (all by default) and add `df` in a single commit."""
        head = self._head()
        if batch is None or batch != head["batch"]:
            self._commit(
                head,
                df,
                head["partitions"] if partitions is None else partitions,
                batch,
            )

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append `df`, first compacting any partitions that have reached `max_folders` folders."""
        head = self._head()
        if batch is None or batch != head["batch"]:
            to_compact = [
                name
                for name, folders in head["partitions"].items()
                if len(folders) >= self._max_folders
            ]
            if to_compact:
                head = self._commit(
                    head, self.read(to_compact), to_compact, head["batch"]
                )
            self._commit(head, df, [], batch)

    def append_new(
        self, df: DataFrame, keys: Sequence[str], batch: str | None = None
    ) -> None:
        """Deduplicate `df` by `keys` and append the rows whose key is not already in the table.

        Rows with equal keys must fall in the same partition. Only the affected partitions are scanned, so
        duplicates are detected however late they arrive, at a cost that does not grow with the history. The
        existing keys are first filtered to those in `df`, which needs no shuffle for a small batch.
        """
        new_df = df.select(self.columns).dropDuplicates(list(keys))
        if self.exists():
            existing_keys = (
                self.read(self.partitions_of(df))
                .select(*keys)
                .join(new_df, list(keys), "left_semi")
            )
            new_df = new_df.join(existing_keys, list(keys), "left_anti")
        self.append(new_df, batch)

    def accumulate(
        self, df: DataFrame, aggs: Mapping[str, Callable[[str], Column]], batch: str
    ) -> None:
        """Merge `df` into the stored totals. `aggs` maps columns to aggregate functions; the rest are grouping keys."""
        partitions = self.partitions_of(df)
        keys = [name for name in self.columns if name not in aggs]
        union_df = self.read(partitions).unionByName(df.select(self.columns))
        self.replace(
            union_df.groupBy(keys).agg(
                *[agg(col).alias(col) for col, agg in aggs.items()]
            ),
            partitions,
            batch,
        )

    def last_added(self) -> DataFrame:
        """Read the rows added by the latest commit. After a replay, these are the rows of the original write."""
        return self._scan(self._head()["added"])

    def unused_folders(self) -> list[str]:
        """List folders orphaned by superseded or incomplete writes. They are safe to delete while no job is running."""
        referenced = _get_write_folders(self._head()["partitions"])
        return [
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names()
            if name not in referenced
        ]


class KeyedTable(VersionedTable):
    """A merge-on-read table of the latest row per key, by `order`. Upserts are idempotent and may arrive out of order.

    An upsert only appends its changes, so its cost scales with the changes rather than the table size. `read`
    merges them, and a partition is compacted once it reaches `max_folders` folders. Changes with one row per key
    may also be appended directly. A row that fails the SQL condition `alive` is a tombstone that deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
        partition: Column | None = None,
        alive: str = "true",
        max_folders: int = 16,
    ):
        super().__init__(spark, path, schema, partition, max_folders)
        self._keys = keys
        self._order = order
        self._alive = alive
        self._definition |= {"keys": list(keys), "order": list(order), "alive": alive}

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df.select(self.columns), self._keys, self._order)

    def read(
        self,
        partitions: Iterable[str] | None = None,
        narrowed: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read a snapshot of the latest row per key. `narrowed` may filter out entire keys before the merge."""
        partition_folders = self._folders(partitions)
        df = narrowed(
            self._scan([folder for folders in partition_folders for folder in folders])
        )
        needs_merge = any(len(folders) > 1 for folders in partition_folders)
        return (self._latest(df) if needs_merge else df).filter(self._alive)

    def upsert(self, changes: DataFrame, batch: str | None = None) -> None:
        """Append the latest row per key from `changes`, to be merged with existing rows on read."""
        self.append(self._latest(changes), batch)


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a table for reading, using the definition in its latest commit. Only the owning job may write to it."""
    definition = _find_latest_commit(Folder(spark, f"{path}/{_COMMITS_DIR}")).get(
        "definition"
    )
    if definition is None:
        raise FileNotFoundError(f"no table at {path}")
    table_cls = KeyedTable if "keys" in definition else VersionedTable
    return table_cls(spark, path, **definition)
