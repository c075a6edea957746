"""Euclidean k-means implemented as iterative DataFrame aggregations.

MLlib's estimator does not accept initial centres, fits one k at a time, and can give different results
depending on partitioning. Here each iteration is one aggregation over all points for any number of
models. Only the centres are collected to the driver; use ``centre_tables`` when there are too many.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_if, desc, expr

from tillhouse.cluster.scratch import cached

#: Maps each model id to its centres, one row per cluster.
Models = Mapping[int, np.ndarray]

MAX_ITERATIONS = 300
# Distance expressions are unrolled for code generation up to this many centres; larger models use a loop.
_MAX_UNROLLED_CENTRES = 16


def assign(points: DataFrame, features: Sequence[str], models: Models) -> DataFrame:
    """Return one row per point and ``model``, with the nearest ``cluster`` and its ``squared_distance``.

    Ties go to the first centre. Both columns are null for a model without centres.
    """
    nearest_sql = _build_nearest_centre_sql(features, "centres", models)
    return (
        points.selectExpr("*", _build_model_rows_sql(centres=models))
        .selectExpr(
            *points.columns,
            "model",
            f"if(size(centres) > 0, {nearest_sql}, NULL) AS nearest",
        )
        .select(*points.columns, "model", "nearest.cluster", "nearest.squared_distance")
    )


def _build_model_rows_sql(**columns: Models) -> str:
    """Build SQL that generates one row per model, with its centres flattened into one array per column.

    Passing the centres as rows keeps them out of the generated code, so every iteration can reuse it.
    """

    def build_row_sql(model_id: int) -> str:
        arrays = [
            f"CAST(array({', '.join(f'{x!r}D' for x in centres[model_id].ravel().tolist())})"
            f" AS ARRAY<DOUBLE>) AS {name}"
            for name, centres in columns.items()
        ]
        return f"struct({model_id} AS model, {', '.join(arrays)})"

    return f"inline(array({', '.join(map(build_row_sql, columns['centres']))}))"


def _build_nearest_centre_sql(
    features: Sequence[str], centres_col: str, models: Models
) -> str:
    def build_candidate_sql(cluster: int | str) -> str:
        distance = " + ".join(
            f"pow({feature} - get({centres_col}, {cluster} * {len(features)} + {axis}), 2)"
            for axis, feature in enumerate(features)
        )
        distance_or_inf = f"coalesce({distance}, double('inf'))"
        return f"struct({distance_or_inf} AS squared_distance, {cluster} AS cluster)"

    max_k = max(1, *map(len, models.values()))
    if max_k <= _MAX_UNROLLED_CENTRES:
        return f"array_min(array({', '.join(map(build_candidate_sql, range(max_k)))}))"
    return f"array_min(transform(sequence(0, {max_k - 1}), index -> {build_candidate_sql('index')}))"


class _IterationStats(NamedTuple):
    sizes: np.ndarray
    arrivals: np.ndarray
    means: np.ndarray


def fit_centres(
    points: DataFrame,
    features: Sequence[str],
    initial_centres: Models,
    tolerance: float = 0.0,
    max_steps: int = MAX_ITERATIONS,
    refill_empty: bool = False,
) -> Models:
    """Run Lloyd's algorithm for each model in ``initial_centres`` and return the fitted centres.

    A model has converged when updating its centres to the cluster means would reassign at most the
    ``tolerance`` fraction of points. The caller's assignment counts as the final iteration. An empty
    cluster keeps its centre, or with ``refill_empty`` is reseeded at the point farthest from any centre.
    """
    current = {model_id: c for model_id, c in initial_centres.items() if len(c)}
    previous = {}
    converged = {}
    with cached(points.select(*features)) as points:
        for _ in range(max_steps - 1):
            if not current:
                break
            for model_id, stats in _run_iteration(
                points, features, current, previous
            ).items():
                num_reassigned = stats.arrivals.sum()
                if (
                    model_id in previous
                    and num_reassigned <= tolerance * stats.sizes.sum()
                ):
                    # The tolerance check applies to the clusters defined by the previous centres.
                    converged[model_id] = (
                        previous[model_id] if num_reassigned else current[model_id]
                    )
                    del current[model_id], previous[model_id]
                elif refill_empty and not stats.sizes.all():
                    previous.pop(model_id, None)
                    current[model_id] = _reseed_empty_clusters(
                        points, features, current[model_id], stats.sizes.argmin()
                    )
                else:
                    previous[model_id], current[model_id] = (
                        current[model_id],
                        stats.means,
                    )
    return {**initial_centres, **converged, **current}


def _run_iteration(
    points: DataFrame, features: Sequence[str], current: Models, previous: Models
) -> dict[int, _IterationStats]:
    """Compute the size, newly assigned point count and mean of each cluster in each model."""
    previous_centres = {**current, **previous}
    squared_radii = {
        model_id: _compute_stable_radii(centres, previous_centres[model_id]) ** 2
        for model_id, centres in current.items()
    }
    # Only points outside their cluster's stable radius need a second search against the previous centres.
    is_reassigned = f"{_build_nearest_centre_sql(features, 'earlier', current)}.cluster != nearest.cluster"
    clusters = (
        points.selectExpr(
            "*",
            _build_model_rows_sql(
                centres=current, earlier=previous_centres, cores=squared_radii
            ),
        )
        .withColumn(
            "nearest", expr(_build_nearest_centre_sql(features, "centres", current))
        )
        .withColumn(
            "is_new",
            expr(
                f"nearest.squared_distance >= cores[nearest.cluster] AND {is_reassigned}"
            ),
        )
        .groupBy("model", "nearest.cluster")
        .agg(count("*"), count_if("is_new"), *map(avg, features))
    )
    stats_by_model = {
        model_id: _IterationStats(np.zeros(len(c)), np.zeros(len(c)), c.copy())
        for model_id, c in current.items()
    }
    for model_id, cluster, size, num_reassigned, *mean in clusters.collect():
        stats = stats_by_model[model_id]
        stats.sizes[cluster], stats.arrivals[cluster], stats.means[cluster] = (
            size,
            num_reassigned,
            mean,
        )
    return stats_by_model


def _compute_stable_radii(centres: np.ndarray, previous: np.ndarray) -> np.ndarray:
    """Return the radius around each centre within which the triangle inequality rules out reassignment."""
    distances = np.linalg.norm(previous[:, None] - previous, axis=2) + np.diag(
        np.full(len(previous), 1e9)
    )
    return np.maximum(
        0.499 * distances.min(axis=1) - np.linalg.norm(centres - previous, axis=1), 0
    )


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], centres: np.ndarray, empty_cluster: int
) -> np.ndarray:
    assignments = assign(points, features, {0: centres})
    new_centres = centres.copy()
    new_centres[empty_cluster] = (
        assignments.orderBy(desc("squared_distance"), *features)
        .select(*features)
        .first()
    )
    return new_centres
