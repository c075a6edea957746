"""Stored tables with incremental per-batch writes and tiered compaction.

Each batch writes its changes to a separate folder. Once a tier has ``MOST_FOLDERS`` writes, they are
compacted into a single write in the next tier. Both the number of writes in a table and the number
of times a row is rewritten therefore grow logarithmically with the number of batches.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, expr, lit

from tillhouse.cluster.distribution import lookup
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.sources.store import Transaction, Snapshot, partition_of, write_of

MOST_FOLDERS = 4
# Bucket counts per tier, starting at the first compacted tier. Each count must divide the final one.
_BUCKETS = (4, 16, 64, 256, 1024)
_HISTORY_TIER = 2


@dataclass(frozen=True)
class GrowingTable:
    """A table that batches append rows to."""

    name: str
    key: Sequence[str] = ()
    #: The lookup key column. Compacted writes are bucketed by it.
    looked_up_by: str | None = None
    #: Alternatively, a column to partition every write by.
    partitioned_by: str | None = None

    def read(self, tables: Snapshot, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to those matching the distinct keys in ``among``."""
        if among is None:
            df = tables.read(self.name)
        else:
            df = lookup(self.near(tables, among), among, among.columns, "semi")
        is_single_write = len(set(map(write_of, tables.folders(self.name)))) <= 1
        return (df if is_single_write else self._merge(df)).drop("batch_no")

    def near(self, tables: Snapshot, among: DataFrame) -> DataFrame:
        """Read the stored rows, pruning buckets that cannot contain a ``looked_up_by`` value in ``among``."""
        folders = tables.folders(self.name)
        if self.looked_up_by and any(map(partition_of, folders)):
            bucket_ids = [
                bucket
                for (bucket,) in among.select(self._bucket(_BUCKETS[-1]))
                .distinct()
                .collect()
            ]
            partitions = {
                "",
                *(
                    f"{bucket % buckets}-of-{buckets}"
                    for bucket in bucket_ids
                    for buckets in _BUCKETS
                ),
            }
            folders = [
                folder for folder in folders if partition_of(folder) in partitions
            ]
        return tables.read_folders(self.name, folders)

    def append(self, change: Transaction, df: DataFrame) -> DataFrame:
        """Compact any full tiers, then append ``df`` and return the written rows."""
        for tier in count():
            folders = [
                folder
                for folder in self._folders(change)
                if _parse_tier(folder) == tier
            ]
            if len(set(map(write_of, folders))) < MOST_FOLDERS:
                break
            merged = self._merge(change.read_folders(self.name, folders))
            self._write(change, merged.hint("rebalance"), tier + 1, folders)
        return self._write(change, df, 0)

    def start_from(self, change: Transaction, history: DataFrame) -> DataFrame:
        """Initialize the table with ``history`` in a compacted tier and return the written rows."""
        return self._write(change, history, _HISTORY_TIER, self._folders(change))

    def _merge(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple batches into the current state."""
        return df

    def _folders(self, tables: Snapshot) -> list[str]:
        return tables.folders(self.name) if self.name in tables else []

    def _write(
        self,
        change: Transaction,
        df: DataFrame,
        tier: int,
        replaced_folders: Sequence[str] = (),
    ) -> DataFrame:
        partition_by = col(self.partitioned_by) if self.partitioned_by else None
        if self.looked_up_by and tier:
            buckets = _BUCKETS[min(tier, len(_BUCKETS)) - 1]
            partition_by = concat(self._bucket(buckets), lit(f"-of-{buckets}"))
        retained_folders = sorted(
            set(self._folders(change)).difference(replaced_folders)
        )
        return change.write(
            self.name, df, retained_folders, partition_by, label=f"tier{tier}"
        )

    def _bucket(self, buckets: int) -> Column:
        # Each block of 100 consecutive IDs shares a bucket, so a batch of recent invoices touches few buckets.
        key_expr = f"string({self.looked_up_by})"
        return expr(
            f"pmod(xxhash64(left({key_expr}, length({key_expr}) - 2)), {buckets})"
        )


def _parse_tier(folder: str) -> int:
    match = re.search(r"/tier(\d+)-", folder)
    return int(match[1]) if match else 0


class UpsertTable(GrowingTable):
    """A table that resolves each key to its row from the latest batch."""

    def upsert(self, change: Transaction, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the written rows."""
        versioned = df.withColumn("batch_no", lit(change.batch).cast("bigint"))
        return self.append(change, versioned).drop("batch_no")

    def _merge(self, df: DataFrame) -> DataFrame:
        return top_n_per_group(df, self.key, [desc("batch_no")], 1).drop("rank")


class AdditiveTable(GrowingTable):
    """A table of running totals that sums each key's rows across all batches."""

    def add(self, change: Transaction, deltas: DataFrame) -> None:
        """Add ``deltas``, which may have multiple rows per key, to the totals."""
        self.append(change, self._merge(deltas))

    def _merge(self, df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in df.columns if name not in self.key]
        return df.groupBy(*self.key).agg(*sums)
