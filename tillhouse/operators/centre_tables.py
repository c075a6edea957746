"""K-means for any number of centres, which are stored in a DataFrame and never collected to the driver.

Points and centres are split into blocks. Each task compares one block of each, and the nearest candidate
is kept for each point. ``centres`` has a consecutively numbered ``cluster`` and the feature columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, explode, expr, lit, sequence, struct

from tillhouse.cluster.scratch import stage
from tillhouse.functions.geometry import find_nearest_centres

CENTRES_PER_BLOCK = 8192
POINTS_PER_BLOCK = 32_768


def assign_clusters(
    points: DataFrame, key: str, features: Sequence[str], centres: DataFrame
) -> DataFrame:
    """Return each point's ``key``, nearest ``cluster`` and ``squared_distance``; ties go to the lowest id.

    Both DataFrames should already be materialized, and ``centres`` must not be empty.
    """
    n_point_blocks = ceil(points.count() / POINTS_PER_BLOCK)
    n_centre_blocks = ceil(centres.count() / CENTRES_PER_BLOCK)

    def replicate_and_group(
        df: DataFrame,
        block_column: str,
        block_expr: str,
        replica_column: str,
        n_replicas: int,
    ) -> GroupedData:
        replica_id = explode(sequence(lit(0), lit(max(n_replicas, 1) - 1)))
        return (
            df.withColumn(block_column, expr(f"int({block_expr})"))
            .withColumn(replica_column, replica_id)
            .groupBy("part", "block")
        )

    def find_nearest_in_block(
        point_block: pa.Table, centre_block: pa.Table
    ) -> pa.Table:
        centre_block = centre_block.sort_by("cluster")
        point_matrix, centre_matrix = (
            np.column_stack(table.select(features).columns)
            for table in (point_block, centre_block)
        )
        nearest_indices, squared_distances = find_nearest_centres(
            point_matrix, centre_matrix
        )
        cluster_ids = centre_block["cluster"].take(nearest_indices)
        return pa.table(
            {
                key: point_block[key],
                "cluster": cluster_ids,
                "squared_distance": squared_distances,
            }
        )

    point_tiles = replicate_and_group(
        points.select(key, *features),
        "part",
        f"pmod(hash({key}), {max(n_point_blocks, 1)})",
        "block",
        n_centre_blocks,
    )
    centre_tiles = replicate_and_group(
        centres, "block", f"cluster % {n_centre_blocks}", "part", n_point_blocks
    )
    schema = (
        f"{key} {dict(points.dtypes)[key]}, cluster bigint, squared_distance double"
    )
    candidates = point_tiles.cogroup(centre_tiles).applyInArrow(
        find_nearest_in_block, schema
    )
    nearest = F.min(struct("squared_distance", "cluster")).alias("best")
    return candidates.groupBy(key).agg(nearest).select(key, "best.*")


def run_kmeans(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    centres: DataFrame,
    max_iterations: int,
) -> DataFrame:
    """Add each point's ``cluster`` after convergence or ``max_iterations``. Empty clusters keep their centres."""
    assignments = None
    for _ in range(max_iterations):
        previous_assignments = assignments
        assignments = stage(
            points.join(assign_clusters(points, key, features, centres), key)
        )
        if (
            previous_assignments is not None
            and assignments.join(
                previous_assignments, [key, "cluster"], "anti"
            ).isEmpty()
        ):
            break
        means = assignments.groupBy("cluster").agg(
            *(avg(feature).alias(feature) for feature in features)
        )
        centres = stage(
            means.union(centres.join(means, "cluster", "anti").select(*means.columns))
        )
    return assignments.drop("squared_distance")
