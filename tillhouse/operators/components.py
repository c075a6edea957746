"""Connected components by randomised contraction.

Each iteration orders the nodes by a newly seeded hash. Each node merges into the lowest-hash node
reachable within its task's block of edges. Even if that is only a direct neighbour, the graph
shrinks by a constant factor, so a long chain takes a logarithmic number of iterations (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, xxhash64

from tillhouse.cluster.distribution import count_rows_per_key, lookup
from tillhouse.cluster.scratch import stage

# With the default Arrow batch size of 10,000 rows, a block holds one million edges.
BATCHES_PER_BLOCK = 100


def connected_components(
    edges: DataFrame, batches_per_block: int = BATCHES_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` in the edge list (``low``, ``high``) with its ``component`` id."""
    edges = stage(edges.select("low", "high").hint("rebalance"))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            stage(_choose_merge_targets(edges, len(mappings), batches_per_block))
        )
        edges = stage(_contract_edges(edges, mappings[-1]))

    # Compose the mappings in reverse order so that only the final join processes all nodes.
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = components.selectExpr("node AS component", "component AS final")
        joined = lookup(mapping, final_mapping, ["component"], "left")
        components = stage(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return components


def _choose_merge_targets(
    edges: DataFrame, seed: int, batches_per_block: int
) -> DataFrame:
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while block := list(islice(batches, batches_per_block)):
            low, high, low_hash, high_hash = map(
                np.asarray, pa.Table.from_batches(block).columns
            )
            nodes, first_indices, endpoints = np.unique(
                [low, high], return_index=True, return_inverse=True
            )
            order = np.argsort(np.concatenate([low_hash, high_hash])[first_indices])
            endpoints = np.argsort(order)[endpoints].reshape(2, -1)
            parent = np.arange(len(nodes))
            while (parent[endpoints[0]] != parent[endpoints[1]]).any():
                np.minimum.at(
                    parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pa.record_batch({"node": nodes[order], "first": nodes[order][parent]})

    hashed = edges.select(
        "*", *(xxhash64(lit(seed), column) for column in edges.columns)
    )
    roots = hashed.mapInArrow(find_local_roots, "node bigint, first bigint")
    return roots.groupBy("node").agg(
        min_by("first", xxhash64(lit(seed), "first")).alias("component")
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    remapped = edges
    for column in edges.columns:
        remapped = lookup(
            remapped,
            targets.toDF(column, f"new_{column}"),
            [column],
            counts=count_rows_per_key(edges, [column]),
        )
    return (
        remapped.filter("new_low != new_high")
        .selectExpr(
            "least(new_low, new_high) AS low", "greatest(new_low, new_high) AS high"
        )
        .distinct()
    )
