"""K-means initialization over the full dataset (Bahmani et al., "Scalable k-means++", 2012).

Each round samples candidates, weighted by squared distance to the nearest existing candidate. Each
candidate is then weighted by the number of points nearest to it, and the candidates are clustered.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, count, desc, expr

from tillhouse.functions.geometry import find_nearest_centres
from tillhouse.operators.kmeans import Models

_NUM_TRIALS = 5
_MAX_ITERATIONS = 50


def initialize_centres(
    points: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    seed: int,
    rounds: int = 2,
    oversampling: int = 64,
) -> Models:
    """Return k initial centres for each k in ``k_values``, capped at the number of distinct points.

    Features must be z-scores. Each of the ``rounds`` samples ``oversampling`` candidates per centre.
    Sampling is based on hashes of the points, so it does not depend on partitioning.
    """
    point_counts = points.groupBy(*features).count()
    # The first round uses squared distance from the origin (the mean), offset to keep every weight positive.
    sampling_weight = expr(
        " + ".join(f"1 + {feature} * {feature}" for feature in features)
    )
    candidates = np.empty((0, len(features)))
    for round_index in range(rounds):
        # Cast to single precision to drop a z-score's low-order digits, which vary with partitioning.
        hash_sql = f"xxhash64({seed}L, {round_index}, {', '.join(f'float({feature})' for feature in features)})"
        exponential_variate = expr(
            f"-ln((shiftrightunsigned({hash_sql}, 12) + 0.5D) / {2**52})"
        )
        priority = col("count") * sampling_weight / exponential_variate
        ranked = point_counts.withColumn("priority", priority).orderBy(
            desc("priority"), *features
        )
        sampled = [
            row[: len(features)]
            for row in ranked.take(oversampling * max(k_values))
            if row.priority > 0
        ]
        candidates = np.vstack([candidates, *sampled])
        if not len(candidates):
            return dict.fromkeys(k_values, candidates)
        sampling_weight = _find_nearest_candidate(features, candidates)[
            "squared_distance"
        ]

    cells = points.withColumn(
        "cell", _find_nearest_candidate(features, candidates)["cell"]
    ).groupBy("cell")
    cell_stats = np.array(
        sorted(cells.agg(count("*"), *map(avg, features)).collect()), dtype=float
    )
    weights = cell_stats[:, 1]
    means = cell_stats[:, 2:]

    def select_best_centres(k: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        trials = [
            _fit_weighted_kmeans(means, weights, k, rng) for _ in range(_NUM_TRIALS)
        ]
        return min(
            trials,
            key=lambda centres: weights @ find_nearest_centres(means, centres)[1],
        )

    return {k: select_best_centres(min(k, len(means))) for k in k_values}


def _find_nearest_candidate(features: Sequence[str], candidates: np.ndarray) -> Column:
    @arrow_udf("cell bigint, squared_distance double")
    def find_nearest(*coordinates: pa.Array) -> pa.Array:
        indices_and_distances = find_nearest_centres(
            np.column_stack(coordinates), candidates
        )
        return pa.StructArray.from_arrays(
            indices_and_distances, ["cell", "squared_distance"]
        )

    return find_nearest(*features)


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize centres with weighted k-means++, then refine them with Lloyd's algorithm."""
    centres, sampling_weights = points[:0], weights
    while len(centres) < k:
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * find_nearest_centres(points, centres)[1]
    labels = None
    for _ in range(_MAX_ITERATIONS):
        previous_labels = labels
        labels = find_nearest_centres(points, centres)[0]
        if np.array_equal(previous_labels, labels):
            break
        for cluster in np.unique(labels):
            in_cluster = labels == cluster
            centres[cluster] = np.average(
                points[in_cluster], axis=0, weights=weights[in_cluster]
            )
    return centres
