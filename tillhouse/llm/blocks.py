"""Corpus-wide word and fingerprint lookups that avoid shuffling the texts.

The corpus is written once, in size-bounded blocks, to a table bucketed by block. Each block sends
lookup requests for its distinct keys. Requests are grouped by key and processed, and the responses are
cogrouped with the texts by block. A block requests each key only once, which limits hot-key skew.

A Spark row costs several times as much as a fingerprint, so the keys sent from one group to another
are batched into a single row as a compressed packet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain, count, islice, pairwise
from math import ceil
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.cluster.distribution import get_shuffle_partitions
from tillhouse.cluster.scratch import new_scratch_folder
from tillhouse.llm.texts import Spans, mix64, get_run_offsets

#: Maximum number of packets a group sends. Additional receivers are reached through multiple hops.
FAN_OUT = 256
_MAX_BUCKETS = 100_000
# Per-row overhead added to the text size, so that blocks of empty texts are bounded too.
_ROW_BYTES = 64
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

TableFunction = Callable[[pa.Table], pa.Table]


class Blocks(NamedTuple):
    """Materialized ``rows`` that Spark can group by ``block`` without a shuffle, and the block count."""

    rows: DataFrame
    size: int


def partition_into_blocks(df: DataFrame, text: str, block_bytes: int) -> Blocks:
    """Write rows in blocks of about ``block_bytes`` of ``text``, adding a unique ``row`` id to each row."""
    buckets = get_bucket_count(df.sparkSession)

    @arrow_udf("bigint")
    def assign_block_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        allocator = BlockIdAllocator(block_bytes, buckets)
        return (
            pa.array(allocator.place(sizes.fill_null(0).to_numpy()))
            for sizes in batches
        )

    assigned_df = df.withColumn(
        "block", assign_block_ids.asNondeterministic()(octet_length(text))
    )
    return store_blocks(assigned_df.withColumn("row", monotonically_increasing_id()))


class BlockIdAllocator:
    """Fills a task's blocks sequentially, assigning ids that are unique across the tasks of a stage.

    A task's ids all hash to the same one of the table's ``buckets``, so each task writes a single file
    and the buckets stay balanced. This is only an optimization and does not affect results.
    """

    def __init__(self, block_bytes: int, buckets: int) -> None:
        partition_id = TaskContext.get().partitionId()
        candidates = (
            np.arange(start, start + buckets)
            for start in count(partition_id << 40, buckets)
        )
        self._free = chain.from_iterable(
            ids[_murmur3(ids) % buckets == partition_id % buckets] for ids in candidates
        )
        self._block_bytes = block_bytes
        self._filled = 0
        self._numbers = []

    def place(self, sizes: np.ndarray) -> np.ndarray:
        """Assign block ids to the next texts, given their sizes in bytes."""
        offsets = np.cumsum(
            np.append(self._filled, sizes.astype(np.int64) + _ROW_BYTES)
        )
        self._filled = offsets[-1]
        self._numbers += islice(
            self._free, self._filled // self._block_bytes + 1 - len(self._numbers)
        )
        return np.array(self._numbers)[offsets[:-1] // self._block_bytes]


def _murmur3(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with 32-bit MurmurHash3 and seed 42, matching Spark SQL's ``hash``."""
    state = np.full(len(values), 42, np.uint32)
    for half in values.astype("<i8").view("<u4").reshape(-1, 2).T:
        half = half * 0xCC9E2D51
        state ^= (half << 15 | half >> 17) * 0x1B873593
        state = (state << 13 | state >> 19) * 5 + 0xE6546B64
    state ^= 8
    state = (state ^ state >> 16) * 0x85EBCA6B
    state = (state ^ state >> 13) * 0xC2B2AE35
    return (state ^ state >> 16).view(np.int32)


def get_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count for a block table, which is also the number of tasks that read it."""
    return min(get_shuffle_partitions(spark), _MAX_BUCKETS)


def store_blocks(df: DataFrame) -> Blocks:
    """Materialize rows to shared storage, bucketed by ``block``, so later steps all see the same data."""
    spark = df.sparkSession
    table_name = f"tillhouse_blocks_{uuid4().hex}"
    writer = df.write.bucketBy(get_bucket_count(spark), "block")
    with releasing_shuffles(spark):
        writer.saveAsTable(
            table_name,
            "parquet",
            path=new_scratch_folder(spark, "blocks"),
            compression="zstd",
        )
    stored_df = spark.table(table_name)
    # Safe to drop: the DataFrame has captured the bucketing metadata, and an external table's files remain.
    spark.sql(f"DROP TABLE {table_name}")
    return Blocks(stored_df, stored_df.select("block").distinct().count())


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each write's shuffle files as soon as the write finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def release_unused_memory(result: pa.Table) -> pa.Table:
    """Release unused Arrow memory, which a reused Python worker would retain, and return ``result``."""
    pa.default_memory_pool().release_unused()
    return result


def exchange_requests(
    blocks: Blocks, build_requests: TableFunction, handle_requests: TableFunction
) -> DataFrame:
    """Run a distributed lookup and return response packets keyed by ``block`` for ``map_with_responses``.

    ``build_requests`` maps a block to requests, each with a ``bucket`` less than the block count.
    ``handle_requests`` receives all requests for one bucket, tagged with the requesting ``block``, and
    returns arbitrary rows whose ``block`` identifies the requester.
    """
    requests_df = _shuffle_packets(
        blocks.rows,
        "block",
        lambda block: with_constant_column(
            build_requests(block), "block", block["block"][0]
        ),
        "bucket",
        blocks.size,
    )
    return _shuffle_packets(
        requests_df,
        "bucket",
        lambda packets: handle_requests(_deserialize_packets(packets)),
        "block",
        blocks.size,
    )


def map_with_responses(
    df: DataFrame,
    responses_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each block and its responses. Blocks with no responses produce no rows."""
    empty_table = to_arrow_schema(schema).empty_table()
    return cogroup_blocks(
        df,
        responses_df,
        lambda block, packets: (
            func(block, _deserialize_packets(packets)) if packets else empty_table
        ),
        schema,
    )


def cogroup_blocks(
    df: DataFrame,
    other_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup two DataFrames by ``block`` and apply ``func`` to each pair of groups."""
    arrow_schema = to_arrow_schema(schema)

    def apply(block: pa.Table, other: pa.Table) -> pa.Table:
        return release_unused_memory(
            func(block, other).select(arrow_schema.names).cast(arrow_schema)
        )

    return (
        df.groupBy("block")
        .cogroup(other_df.groupBy("block"))
        .applyInArrow(apply, schema)
    )


def find_duplicate_keys(
    blocks: Blocks, extract_keys: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Return responses listing each block's 64-bit keys that occur more than once in the corpus.

    Keys are compared by their bucket plus 32 more bits, so ``is_duplicate_key`` has no false negatives
    and a false positive rate of about one in a few thousand.
    """
    buckets = blocks.size

    def build_requests(block: pa.Table) -> pa.Table:
        keys = np.sort(_truncate_keys(extract_keys(block), buckets))
        run_offsets = get_run_offsets(keys)
        keys = keys[run_offsets[:-1]]
        return pa.table(
            {"bucket": keys >> 32, "key": keys, "repeated": np.diff(run_offsets) > 1}
        )

    def handle_requests(requests: pa.Table) -> pa.Table:
        keys = np.sort(requests["key"].to_numpy())
        in_multiple_blocks = pc.is_in(
            requests["key"], pa.array(keys[1:][keys[1:] == keys[:-1]])
        )
        return requests.select(["block", "key"]).filter(
            pc.or_(in_multiple_blocks, requests["repeated"])
        )

    return exchange_requests(blocks, build_requests, handle_requests)


def is_duplicate_key(keys: np.ndarray, responses: pa.Table, buckets: int) -> np.ndarray:
    """Return a mask of the block's keys that appear in its responses from ``find_duplicate_keys``."""
    is_duplicate = pc.is_in(
        pa.array(_truncate_keys(keys, buckets)), responses["key"].combine_chunks()
    )
    return is_duplicate.to_numpy(zero_copy_only=False)


def merge_block_spans(block: pa.Table, spans: pa.Table) -> Spans:
    """Map spans (``row``, ``start``, ``end``) to row positions within the block and merge them."""
    row_indices = (
        pc.index_in(spans["row"], block["row"].combine_chunks())
        .to_numpy()
        .astype(np.int64)
    )
    return Spans(
        row_indices, spans["start"].to_numpy(), spans["end"].to_numpy()
    ).merged()


def with_constant_column(table: pa.Table, name: str, value: pa.Scalar) -> pa.Table:
    """Return the table with a constant column appended."""
    return table.append_column(name, pa.repeat(value, table.num_rows))


def append_columns(table: pa.Table, **columns: pa.Array | np.ndarray) -> pa.Table:
    """Return the table with the given columns added."""
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


def extend_schema(df: DataFrame, kept: list[str], added_ddl: str) -> StructType:
    """Build a nullable schema from the ``kept`` columns of ``df`` followed by those in ``added_ddl``."""
    return StructType(
        [*(df.schema[name] for name in kept), *StructType.fromDDL(added_ddl)]
    ).toNullable()


def _truncate_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(buckets << 32)).view(np.int64)


def _shuffle_packets(
    df: DataFrame,
    sender_key: str,
    func: TableFunction,
    receiver_key: str,
    num_groups: int,
) -> DataFrame:
    """Apply ``func`` to each ``sender_key`` group and return its output as packets keyed by ``receiver_key``.

    There are about ``num_groups`` senders and as many receivers. On a large corpus, an all-to-all
    exchange would leave one key per packet, so packets are routed through relays. Each relay serves a
    subset of the receivers, reading from ``FAN_OUT`` groups and forwarding to as many.
    """
    fan_out = FAN_OUT

    def shuffle_hop(
        input_df: DataFrame,
        group_columns: list[str],
        transform: TableFunction,
        num_relays: int,
    ) -> DataFrame:
        def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            table = transform(group)
            targets = table[receiver_key].to_numpy()
            if num_relays < num_groups:
                targets = (mix64(targets) % np.uint64(num_relays)).view(np.int64)
            # Routing depends only on the group key, so it is deterministic across task retries.
            origin = pa.scalar(hash(tuple(part.as_py() for part in key)))
            return release_unused_memory(
                with_constant_column(
                    _build_packets(table, receiver_key, targets), "origin", origin
                )
            )

        return input_df.groupBy(*group_columns).applyInArrow(
            pack_group, f"{receiver_key} bigint, packet binary, origin bigint"
        )

    num_relays = fan_out
    packets_df = shuffle_hop(df, [sender_key], func, num_relays)
    while num_relays < num_groups:
        packets_df = packets_df.withColumn(
            "lane", pmod(xxhash64("origin"), lit(ceil(num_groups / num_relays)))
        )
        num_relays *= fan_out
        packets_df = shuffle_hop(
            packets_df, [receiver_key, "lane"], _deserialize_packets, num_relays
        )
    return packets_df


def _build_packets(table: pa.Table, receiver_key: str, targets: np.ndarray) -> pa.Table:
    order = np.argsort(targets, kind="stable")
    table, run_offsets = table.combine_chunks(), get_run_offsets(targets[order])
    packets = [
        _serialize_table(table.take(order[start:end]))
        for start, end in pairwise(run_offsets)
    ]
    return pa.table(
        {
            receiver_key: targets[order[run_offsets[:-1]]],
            "packet": pa.array(packets, pa.binary()),
        }
    )


def _serialize_table(table: pa.Table) -> bytes:
    encodings = {pa.int64(): "DELTA_BINARY_PACKED", pa.binary(): "DELTA_BYTE_ARRAY"}
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=False,
        column_encoding={
            field.name: encodings[field.type]
            for field in table.schema
            if field.type in encodings
        },
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_packets(packets: pa.Table) -> pa.Table:
    files = (
        pq.ParquetFile(pa.BufferReader(packet.as_buffer()))
        for packet in packets["packet"]
    )
    return pa.concat_tables(file.read(use_threads=False) for file in files)
