"""Approximate nearest neighbours by cosine similarity: multiprobe cross-polytope LSH with exact reranking.

Each row is indexed in one bucket per hash table, and each query probes its most likely buckets. The
number of probes needed depends on the data, so it is calibrated: a brute-force search gives the ground
truth for a bounded sample of rows, and the probe count is chosen to reach the target recall on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
)

from tillhouse.cluster.distribution import lookup, get_shuffle_partitions
from tillhouse.cluster.scratch import stage
from tillhouse.llm.columns import AliasedTable, require_positive
from tillhouse.llm.cross_polytope import CrossPolytopeTables
from tillhouse.llm.texts import concat_ranges, get_run_offsets, flag_run_starts
from tillhouse.operators.ordering import hash_sample, top_n_per_group

_MIN_HASH_BITS = 7
_ROWS_PER_BATCH = 64
_VALUES_PER_PARTITION = 2**22
_VALUES_PER_HASH_BATCH = 2**21
# Exceeds the floating-point difference between two summation orders of a cosine similarity.
_ROUNDING_TOLERANCE = 1e-11
_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"


class IndexSettings(NamedTuple):
    """Settings for the LSH index."""

    tables: int = 16
    #: Target number of rows per bucket. The number of buckets grows with the data.
    bucket_rows: int = 256
    #: Target recall: the fraction of the sample's true neighbours that the probes must find.
    recall: float = 0.98
    #: Number of rows searched by brute force to calibrate the probe count.
    sample_rows: int = 256
    #: Buckets with more rows or queries than this are split into tiles. All pairs are still compared.
    tile_rows: int = 2048
    seed: int = 0


def find_nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    k: int = 5,
    index: IndexSettings = IndexSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per ``query_id``: 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the exact cosine similarity in double precision, with ties broken by the smaller id. A
    query never matches its own id, and it gets fewer than ``k`` rows only if no more exist. Ids are
    integers. Rows and queries are ignored if the id is null, or the vector is null, zero, or has a null
    or non-finite component. Shorter vectors are zero-padded. Vectors that share an id count as one row
    or query, using their highest score.
    """
    require_positive(
        k=k,
        **{name: value for name, value in index._asdict().items() if name != "seed"},
    )
    # Among duplicate vectors, only those with the smallest ids can appear in any query's top k.
    points = top_n_per_group(
        _select_valid_vectors(df, id_column, vector_column), ["vector"], ["id"], k + 1
    )
    points = stage(points.drop("rank"))
    pending_queries = stage(_select_valid_vectors(queries, id_column, vector_column))
    combined = points.withColumn("indexed", lit(True)).union(
        pending_queries.withColumn("indexed", lit(False))
    )
    ((num_points, num_pending, dimension),) = combined.selectExpr(
        "count_if(indexed)", "count_if(NOT indexed)", "coalesce(max(size(vector)), 1)"
    ).collect()

    bits = max(_MIN_HASH_BITS, round(log2(max(num_points, 1) / index.bucket_rows)))
    tables = CrossPolytopeTables(dimension, index.tables, bits, index.seed)
    sample = hash_sample(
        points, ["id"], index.sample_rows, index.seed, num_points
    ).toArrow()
    num_probes = _estimate_probe_count(
        points, sample, tables, dimension, k, index.recall
    )
    indexed_points = stage(_with_buckets(points, tables, dimension, 1))

    partial_results = []
    while True:
        num_values = (num_points + num_pending * num_probes) * index.tables * dimension
        num_partitions = max(
            get_shuffle_partitions(df.sparkSession),
            ceil(num_values / _VALUES_PER_PARTITION),
        )
        tiles = _assign_tiles(
            indexed_points,
            stage(_with_buckets(pending_queries, tables, dimension, num_probes)),
            index.tile_rows,
        )
        top_k = stage(
            _rank_top_k(_rerank_candidates(tiles, num_partitions, dimension, k), k)
        )
        completed_ids = top_k.filter(col("rank") == k).select("query_id")
        pending_queries = stage(
            pending_queries.join(completed_ids.toDF("id"), "id", "anti")
        )
        if num_probes == tables.buckets or not (num_pending := pending_queries.count()):
            break
        # Retry queries that found fewer than k neighbours, using more probes.
        partial_results.append(top_k.join(completed_ids, "query_id", "semi"))
        num_probes = min(8 * num_probes, tables.buckets)
    for partial_result in partial_results:
        top_k = top_k.unionByName(partial_result)
    return top_k


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    aliased = AliasedTable(df)
    is_float32 = (
        aliased.rows.schema[aliased.alias(vector_column)].dataType.simpleString()
        == "array<float>"
    )
    vector = aliased[vector_column].cast(
        "array<float>" if is_float32 else "array<double>"
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return (
        aliased.rows.select(
            aliased[id_column].cast("bigint").alias("id"), vector.alias("vector")
        )
        .filter(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .distinct()
    )


def _estimate_probe_count(
    points: DataFrame,
    sample: pa.Table,
    tables: CrossPolytopeTables,
    dimension: int,
    k: int,
    recall: float,
) -> int:
    """Return the minimum number of probes that reaches the target ``recall`` on the sample."""
    queries = _Vectors.of(sample, dimension)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = []
        for batch in batches:
            top_k = [
                _select_distinct_top_k(
                    [
                        *top_k,
                        *_find_exact_neighbours(
                            queries, _Vectors.of(pa.table(batch), dimension), k
                        ),
                    ],
                    k,
                )
            ]
        yield from _select_distinct_top_k(top_k, k).to_batches()

    ground_truth = _rank_top_k(
        points.mapInArrow(brute_force_search, _PAIR_SCHEMA), k
    ).selectExpr("query_id", "vec_id AS id")
    # Safe to broadcast: at most k rows per sample row. If an id has several vectors, only one is used.
    by_pair = points.join(broadcast(ground_truth), "id").groupBy("query_id", "id")
    ground_truth = by_pair.agg(F.min("vector").alias("vector")).toArrow()
    if not ground_truth.num_rows:
        return tables.buckets
    neighbour_buckets = np.concatenate(
        list(
            _iter_probe_buckets(tables, _Vectors.of(ground_truth, dimension).values, 1)
        )
    )
    query_indices = pc.index_in(
        ground_truth["query_id"], sample["id"].combine_chunks()
    ).to_numpy()
    target_hits = min(ceil(recall * len(query_indices)), len(query_indices))
    num_probes = 4
    while True:
        num_probes = min(4 * num_probes, tables.buckets)
        probes_needed = []
        for query_index, probed_buckets in enumerate(
            chain.from_iterable(_iter_probe_buckets(tables, queries.values, num_probes))
        ):
            is_hit = (
                probed_buckets == neighbour_buckets[query_indices == query_index]
            ).any(axis=1)
            probes_needed += (is_hit.argmax(axis=1) + 1)[is_hit.any(axis=1)].tolist()
        if len(probes_needed) >= target_hits:
            return sorted(probes_needed)[target_hits - 1]


def _with_buckets(
    df: DataFrame, tables: CrossPolytopeTables, dimension: int, num_probes: int
) -> DataFrame:
    @arrow_udf("array<bigint>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        buckets = np.concatenate(
            list(
                _iter_probe_buckets(
                    tables, _scale_vectors(vectors, dimension), num_probes
                )
            ),
            axis=None,
        )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * tables.tables * num_probes, buckets
        )

    return df.withColumn("buckets", compute_buckets("vector"))


def _iter_probe_buckets(
    tables: CrossPolytopeTables, vectors: np.ndarray, num_probes: int
) -> Iterator[np.ndarray]:
    """Yield the vectors' probe buckets in batches to limit the size of intermediate arrays."""
    batch_size = max(1, _VALUES_PER_HASH_BATCH // (num_probes * vectors.shape[1] * 4))
    for start in range(0, len(vectors), batch_size):
        batch = vectors[start : start + batch_size]
        yield tables.probe(
            batch / np.linalg.norm(batch, axis=1, keepdims=True), num_probes
        )


def _assign_tiles(
    indexed_points: DataFrame, queries: DataFrame, tile_rows: int
) -> DataFrame:
    """Assign tiles, salting skewed buckets so each query-row pair in a bucket shares exactly one of its tiles."""
    entries = indexed_points.withColumn("asks", lit(False)).union(
        queries.withColumn("asks", lit(True))
    )
    entries = entries.selectExpr("id", "vector", "asks", "explode(buckets) AS bucket")
    side_filters = {"row_parts": "NOT asks", "query_parts": "asks"}
    split_counts = (
        expr(f"greatest(ceil(count_if({condition}) / {tile_rows}), 1) AS {name}")
        for name, condition in side_filters.items()
    )
    skewed_buckets = entries.groupBy("bucket").agg(
        count("*").alias("entries"), *split_counts
    )
    skewed_buckets = stage(skewed_buckets.filter("row_parts > 1 OR query_parts > 1"))
    return (
        lookup(
            entries,
            skewed_buckets.drop("entries"),
            ["bucket"],
            "left",
            skewed_buckets.select("bucket", "entries"),
        )
        .fillna(1, list(side_filters))
        .withColumn(
            "own", expr("pmod(xxhash64(id, vector), if(asks, query_parts, row_parts))")
        )
        .withColumn(
            "other", expr("explode(sequence(0, if(asks, row_parts, query_parts) - 1))")
        )
        .selectExpr(
            "id",
            "vector",
            "asks",
            "xxhash64(bucket, if(asks, own, other), if(asks, other, own)) AS tile",
        )
    )


def _rerank_candidates(
    tiles: DataFrame, num_partitions: int, dimension: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` candidates within each partition of the tiles."""

    def rerank(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("tile")
        candidates = []
        for start, end in pairwise(get_run_offsets(partition["tile"].to_numpy())):
            tile = _Vectors.of(partition[start:end], dimension)
            is_query = partition["asks"][start:end].to_numpy()
            candidates += _find_exact_neighbours(
                tile.only(is_query), tile.only(~is_query), k
            )
        return _select_distinct_top_k(candidates, k)

    partitioned = tiles.withColumn("share", pmod("tile", lit(num_partitions)))
    return partitioned.groupBy("share").applyInArrow(rerank, _PAIR_SCHEMA)


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    deduplicated = pairs.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_k = top_n_per_group(deduplicated, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimension: int) -> _Vectors:
        values = _scale_vectors(table["vector"].combine_chunks(), dimension)
        return cls(
            table["id"].to_numpy(), values, np.sqrt((values * values).sum(axis=1))
        )

    def only(self, selection: np.ndarray | slice) -> _Vectors:
        return _Vectors(
            self.ids[selection], self.values[selection], self.norms[selection]
        )


def _scale_vectors(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Return the vectors as matrix rows, each scaled by a power of two to avoid overflow and preserve cosines."""
    values = np.zeros((len(vectors), dimension))
    values[np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _find_exact_neighbours(
    queries: _Vectors, points: _Vectors, k: int
) -> Iterator[pa.Table]:
    """Yield the exact ``k`` nearest neighbours of each query among ``points``."""
    if not len(points.ids):
        return
    # Points that share an id count as one neighbour, so keep an extra candidate for each duplicate.
    num_candidates = min(
        k + len(points.ids) - len(np.unique(points.ids)), len(points.ids)
    )
    for start in range(0, len(queries.ids), _ROWS_PER_BATCH):
        batch = queries.only(slice(start, start + _ROWS_PER_BATCH))
        is_other_id = batch.ids[:, None] != points.ids
        approx_scores = np.where(
            is_other_id,
            batch.values @ points.values.T / np.outer(batch.norms, points.norms),
            -np.inf,
        )
        cutoffs = np.partition(approx_scores, -num_candidates, axis=1)[
            :, [-num_candidates]
        ]
        # Matrix product rounding depends on row position. Rescore in a fixed order so equal vectors tie exactly.
        query_indices, point_indices = np.nonzero(
            is_other_id & (approx_scores >= cutoffs - _ROUNDING_TOLERANCE)
        )
        scores = (batch.values[query_indices] * points.values[point_indices]).sum(
            axis=1
        ) / (batch.norms[query_indices] * points.norms[point_indices])
        yield _select_distinct_top_k(
            [
                pa.table(
                    {
                        "query_id": batch.ids[query_indices],
                        "vec_id": points.ids[point_indices],
                        "score": scores,
                    }
                )
            ],
            k,
        )


def _select_distinct_top_k(candidates: list[pa.Table], k: int) -> pa.Table:
    """Return the ``k`` highest-scoring candidates per query, deduplicated by ``vec_id``."""
    empty = pa.table(
        {"query_id": np.int64([]), "vec_id": np.int64([]), "score": np.float64([])}
    )
    pairs = pa.concat_tables([empty, *candidates])
    query_ids, vec_ids, scores = (column.to_numpy() for column in pairs.columns)
    order = np.lexsort([-scores, vec_ids, query_ids])
    order = order[flag_run_starts(query_ids[order], vec_ids[order])]
    order = order[np.lexsort([-scores[order], query_ids[order]])]
    run_offsets = get_run_offsets(query_ids[order])
    return pairs.take(
        order[concat_ranges(run_offsets[:-1], np.minimum(np.diff(run_offsets), k))]
    )
