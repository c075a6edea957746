"""Named Parquet tables under one root directory, with atomic multi-table commits.

Overwriting Parquet in place can leave new dimensions beside old facts when a job fails. Data is
therefore always written to new folders, ``<root>/<table>/<id>``, and a small JSON manifest, written
last, lists each table's folders. Readers use the latest manifest in ``<root>/_manifests``.

A store supports one writer application at a time. To keep a stream from filling the disk, the writer
deletes its own data and manifests once they have been unreferenced for a given number of commits.
Files written by earlier applications are never deleted.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.cluster import files

RETAINED_VERSIONS = 20
_PARTITION = "part"


class MissingTableError(LookupError):
    """A table was never stored, or the job that writes it has not finished."""


class _Table(NamedTuple):
    schema: dict
    folders: list[str]


def partition_of(folder: str) -> str:
    """Return the partition value of a table folder, or an empty string if it is unpartitioned."""
    return folder.partition(f"/{_PARTITION}=")[2]


def write_of(folder: str) -> str:
    """Return the base folder of the write that produced ``folder``, without any partition suffix."""
    return folder.partition(f"/{_PARTITION}=")[0]


class Snapshot:
    """A consistent, read-only view of a set of tables."""

    def __init__(
        self, spark: SparkSession, root: str, tables: dict[str, _Table]
    ) -> None:
        self.spark = spark
        self.root = root
        self._tables = tables

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def names(self) -> list[str]:
        """Return all table names in sorted order."""
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet folders, relative to the root."""
        if name not in self._tables:
            raise MissingTableError(
                f"no finished table {name!r} in {self.root}; run the job that writes it"
            )
        return self._tables[name].folders

    def partitions(self, name: str) -> set[str]:
        """Return the partition values of a partitioned table."""
        return set(map(partition_of, self.folders(name)))

    def read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a table."""
        return self._scan(_Table(self._tables[name].schema, list(folders)))

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        folders = self.folders(name)
        if partitions is not None:
            folders = [
                folder for folder in folders if partition_of(folder) in partitions
            ]
        return self.read_folders(name, folders)

    def _scan(self, table: _Table) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not table.folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{f}" for f in table.folders)
        )


class Transaction(Snapshot):
    """A set of writes committed atomically. Reads in the transaction see its uncommitted writes."""

    def __init__(self, snapshot: Snapshot, batch_id: int) -> None:
        super().__init__(snapshot.spark, snapshot.root, dict(snapshot._tables))
        #: The snapshot taken at the start of the transaction.
        self.before = snapshot
        #: The ID of the micro-batch being applied, or -1 outside a stream.
        self.batch = batch_id
        self._made: dict[str, files.ManagedFolder] = {}

    def clear(self, name: str, schema: str) -> None:
        """Create or replace the table as an empty table with the given schema."""
        self._tables[name] = _Table(StructType.fromDDL(schema).jsonValue(), [])

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Column | None = None,
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows.

        ``partition_by`` computes each row's partition value, and ``sort_by`` sorts the rows within
        each file of a partition.
        """
        return self.write(name, df, [], partition_by, sort_by)

    def append(
        self, name: str, df: DataFrame, partition_by: Column | None = None
    ) -> DataFrame:
        """Append ``df`` to the table, creating it if needed, and return the written rows."""
        return self.write(
            name, df, self.folders(name) if name in self else [], partition_by
        )

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Column,
        partitions: Collection[str],
    ) -> DataFrame:
        """Overwrite the given partitions with ``df``, leaving other partitions' files untouched."""
        retained_folders = [
            folder
            for folder in self.folders(name)
            if partition_of(folder) not in partitions
        ]
        return self.write(name, df, retained_folders, partition_by)

    def write(
        self,
        name: str,
        df: DataFrame,
        retained_folders: list[str],
        partition_by: Column | None = None,
        sort_by: Sequence[str] = (),
        label: str = "data",
    ) -> DataFrame:
        """Set the table to ``retained_folders`` plus ``df``, written to a new folder prefixed with ``label``."""
        target = files.ManagedFolder(self.spark, f"{self.root}/{name}", label)
        folder = f"{name}/{target.name}"
        path = target.path
        self._made[folder] = target
        if partition_by is None:
            df.write.parquet(path)
            new_folders = [folder]
        else:
            # Rebalance to get evenly sized files and split a large partition across tasks.
            rebalanced = df.withColumn(_PARTITION, partition_by).hint(
                "rebalance", _PARTITION
            )
            rebalanced.sortWithinPartitions(_PARTITION, *sort_by).write.partitionBy(
                _PARTITION
            ).parquet(path)
            entries = files.list_names(self.spark, path)
            new_folders = [
                f"{folder}/{entry}" for entry in entries if entry.startswith(_PARTITION)
            ]
        schema = df.schema.jsonValue()
        self._tables[name] = _Table(schema, retained_folders + new_folders)
        return self._scan(_Table(schema, new_folders))


class TableStore(Snapshot):
    """A snapshot of the tables under ``root`` taken when the store is opened, plus its own commits.

    Replaced data stays readable for ``kept_versions`` commits, which should outlast the slowest
    reader. Pass ``None`` to retain it indefinitely.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        kept_versions: int | None = RETAINED_VERSIONS,
    ) -> None:
        if kept_versions is not None and kept_versions < 1:
            raise ValueError(
                f"at least the current version must be kept, got {kept_versions}"
            )
        super().__init__(spark, files.qualified(spark, root), {})
        self.last_batch = -1
        self._version = self._newest_version()
        self._lock = Lock()
        self._made: dict[str, files.ManagedPath] = {}
        self._recently_used: deque[set[str]] = deque(maxlen=kept_versions)
        if self._version:
            manifest = json.loads(files.read_text(spark, self._manifest(self._version)))
            self._tables = {
                name: _Table(**table) for name, table in manifest["tables"].items()
            }
            self.last_batch = manifest["last_batch"]

    @contextmanager
    def change(self, batch_id: int = -1) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an error.

        A stream passes its ``batch_id``, which is committed atomically with the data.
        """
        base_tables = self._tables
        change = Transaction(Snapshot(self.spark, self.root, base_tables), batch_id)
        yield change
        modified_tables = {
            name: t
            for name, t in change._tables.items()
            if t is not base_tables.get(name)
        }
        with self._lock:
            self._publish(
                {**self._tables, **modified_tables}, max(batch_id, self.last_batch)
            )
            self._made.update(change._made)
            self._discard_own_old_data()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table in its own transaction and return the written rows."""
        with self.change() as change:
            return change.replace(name, df)

    def unused_folders(self) -> list[str]:
        """List folders of replaced or orphaned data, for a retention policy to clean up."""
        existing_folders = [
            f"{name}/{folder}"
            for name in self.names()
            for folder in files.list_names(self.spark, f"{self.root}/{name}")
        ]
        used_folders = self._used_folders()
        return [
            f"{self.root}/{folder}"
            for folder in existing_folders
            if folder not in used_folders
        ]

    def _used_folders(self) -> set[str]:
        return {
            write_of(folder)
            for table in self._tables.values()
            for folder in table.folders
        }

    def _manifest(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:012d}.json"

    def _newest_version(self) -> int:
        names = files.list_names(self.spark, f"{self.root}/_manifests")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def _discard_own_old_data(self) -> None:
        self._recently_used.append(
            {self._manifest(self._version), *self._used_folders()}
        )
        for folder in set(self._made).difference(*self._recently_used):
            self._made.pop(folder).remove()

    def _publish(self, tables: dict[str, _Table], last_batch: int) -> None:
        manifest = {
            "last_batch": last_batch,
            "tables": {name: table._asdict() for name, table in tables.items()},
        }
        path = self._manifest(self._version + 1)
        if self._newest_version() != self._version:
            raise FileExistsError(f"another writer has published {path}")
        self._made[path] = files.create_whole(self.spark, path, json.dumps(manifest))
        self._tables, self.last_batch = tables, last_batch
        self._version += 1
