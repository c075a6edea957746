"""Customer segmentation: k-means on RFM z-scores, with clusters labelled by mean spend.

``metrics`` has one precomputed row of RFM metrics per ``customer_id``, and ``points`` adds their
z-scores. ``labels`` holds each customer's previously assigned ``segment_label``.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    expr,
    get,
    lit,
    row_number,
    sqrt,
    try_element_at,
)

from tillhouse.cluster.distribution import lookup
from tillhouse.cluster.scratch import (
    MaterializedResult,
    materialize,
    materialize_or_inline,
    stage,
)
from tillhouse.functions.exact import ratio, ratio_sort_key
from tillhouse.functions.literals import text_array
from tillhouse.operators import centre_tables
from tillhouse.operators.kmeans import MAX_ITERATIONS, Models, assign, fit_centres
from tillhouse.operators.ordering import with_row_number
from tillhouse.operators.rfm import METRICS
from tillhouse.operators.scaling import Scaler
from tillhouse.operators.seeding import initialize_centres

FEATURES = ("z_recency", "z_frequency", "z_monetary")
# Segment names by descending mean spend. Additional segments are named "Segment 5" onwards.
SEGMENT_NAMES = ("Champions", "Loyal Customers", "At Risk", "Lost")
# By default, k-means stops when another iteration would reassign at most this fraction of customers.
CONVERGENCE_TOLERANCE = 0.002
# Above this count, centres are stored in a table instead of being inlined in the query plan.
MOST_INLINE_CENTRES = 256


def get_segment_names(count: int) -> list[str]:
    """Return ``count`` segment names, ordered by descending mean spend."""
    extra_names = [
        f"Segment {rank}" for rank in range(len(SEGMENT_NAMES) + 1, count + 1)
    ]
    return [*SEGMENT_NAMES, *extra_names][:count]


def build_segment_aggregates() -> list[Column]:
    """Return aggregate expressions for a segment's customer count and mean RFM metrics."""
    return [
        F.count("*").alias("customers"),
        avg("recency_days").alias("avg_recency"),
        avg("frequency").alias("avg_frequency"),
        ratio(F.sum("monetary"), F.count("*")).alias("avg_monetary"),
    ]


def standardize(metrics: DataFrame) -> DataFrame:
    """Add a z-score column for each RFM metric. Outliers are not clipped or removed."""
    return Scaler.fit(metrics, METRICS).standardize(metrics, FEATURES)


def with_labels(
    customers: DataFrame,
    labels: DataFrame,
    how: str = "inner",
    name: str = "segment_label",
) -> DataFrame:
    """Join each customer to their stored label."""
    customer_labels = labels.select(
        col("customer_id").cast("string"), col("segment_label").alias(name)
    )
    return customers.join(customer_labels, "customer_id", how)


def _fit_models(
    points: DataFrame, k_values: Sequence[int], seed: int, tolerance: float
) -> Models:
    if min(k_values) < 1:
        raise ValueError(f"there must be at least 1 cluster, got {min(k_values)}")
    initial_centres = initialize_centres(points, FEATURES, k_values, seed)
    return fit_centres(points, FEATURES, initial_centres, tolerance, refill_empty=True)


def label_clusters(clustered: DataFrame) -> DataFrame:
    """Add ``segment_label`` by ranking clusters on descending mean spend, breaking ties by cluster ID."""
    totals = clustered.groupBy("cluster").agg(F.sum("monetary"), F.count("*")).collect()
    mean_spend = {
        cluster: Fraction(total) / size
        for cluster, total, size in totals
        if cluster is not None
    }
    ranked = sorted(mean_spend, key=lambda cluster: (-mean_spend[cluster], cluster))
    names = dict(zip(ranked, get_segment_names(len(ranked))))
    label_array = text_array(map(names.get, range(max(names, default=-1) + 1)))
    return clustered.withColumn("segment_label", get(label_array, "cluster"))


def assign_segments(points: DataFrame, model: Models) -> DataFrame:
    """Assign each point to the nearest ``cluster`` of a single model and add its ``segment_label``."""
    return label_clusters(
        assign(points, FEATURES, model).select(*points.columns, "cluster")
    )


def cluster_customers(
    metrics: DataFrame,
    clusters: int = 4,
    seed: int = 42,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> DataFrame:
    """Run k-means and add ``cluster`` and ``segment_label``.

    With fewer distinct points than clusters, each distinct point gets its own cluster. Fitting stops
    when the next iteration would reassign at most a ``tolerance`` fraction of customers.
    """
    points = standardize(metrics)
    return assign_segments(
        points, _fit_models(points, [clusters], seed, tolerance)
    ).drop(*FEATURES)


def compare_segment_counts(
    metrics: DataFrame,
    k_values: Sequence[int] = (3, 4, 5, 6),
    seed: int = 42,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> DataFrame:
    """Return segment profiles for each cluster count ``k``. All models are fitted together."""
    points = standardize(metrics)
    total_variance = " + ".join(f"var_pop({feature})" for feature in FEATURES)
    profiles = (
        assign(points, FEATURES, _fit_models(points, k_values, seed, tolerance))
        .groupBy(col("model").alias("k"), "cluster")
        .agg(
            *build_segment_aggregates(),
            expr(f"count(*) * ({total_variance}) AS within_ss"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("k").orderBy(desc("avg_monetary"), "cluster")
    )
    label = element_at(text_array(get_segment_names(max(k_values))), rank).alias(
        "segment_label"
    )
    return profiles.select("k", label, *profiles.columns[2:])


def compute_segment_centres(points: DataFrame, labels: DataFrame) -> MaterializedResult:
    """Compute the centre (mean feature vector) of each non-empty segment."""
    by_label = with_labels(points, labels).groupBy("segment_label")
    return materialize_or_inline(
        by_label.agg(*(avg(feature).alias(feature) for feature in FEATURES))
    )


def collect_centres(
    segment_centres: MaterializedResult,
) -> tuple[list[str], np.ndarray]:
    """Collect a small set of labels and their centres to the driver, in ascending label order."""
    rows = segment_centres.rows.orderBy("segment_label").take(segment_centres.size)
    centres = np.array([row[1:] for row in rows], dtype=float).reshape(
        segment_centres.size, len(FEATURES)
    )
    return [row.segment_label for row in rows], centres


def _build_centre_table(segment_centres: MaterializedResult) -> DataFrame:
    return stage(with_row_number(segment_centres.rows, ["segment_label"], "cluster"))


def assign_unlabelled(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each unlabelled customer's nearest segment and the ``distance`` to its centre."""
    points = standardize(metrics)
    segment_centres = compute_segment_centres(points, labels)
    unlabelled = with_labels(points, labels, "anti")
    if segment_centres.size <= MOST_INLINE_CENTRES:
        names, centres = collect_centres(segment_centres)
        assigned = assign(unlabelled, FEATURES, {0: centres})
        assigned = assigned.withColumn(
            "segment_label", get(text_array(names), "cluster")
        )
    else:
        centres = _build_centre_table(segment_centres)
        assigned = stage(
            centre_tables.assign_clusters(
                stage(unlabelled), "customer_id", FEATURES, centres
            )
        )
        assigned = lookup(
            assigned, centres.select("cluster", "segment_label"), ["cluster"]
        )
    return assigned.select(
        "customer_id", "segment_label", sqrt("squared_distance").alias("distance")
    )


def refine_segments(
    metrics: DataFrame, labels: DataFrame, max_steps: int = MAX_ITERATIONS
) -> DataFrame:
    """Re-cluster all customers, starting from the stored segments' centres, until convergence or ``max_steps``."""
    points = standardize(metrics)
    segment_centres = compute_segment_centres(points, labels)
    if segment_centres.size <= MOST_INLINE_CENTRES:
        _, centres = collect_centres(segment_centres)
        assigned = assign_segments(
            points, fit_centres(points, FEATURES, {0: centres}, max_steps=max_steps)
        )
    else:
        assigned = _label_clusters_distributed(
            centre_tables.run_kmeans(
                points,
                "customer_id",
                FEATURES,
                _build_centre_table(segment_centres),
                max_steps,
            )
        )
    relabelled = with_labels(assigned, labels, "left", "previous_label")
    return relabelled.select("customer_id", "previous_label", "segment_label")


def _label_clusters_distributed(clustered: DataFrame) -> DataFrame:
    """Distributed version of ``label_clusters`` that scales to any number of clusters."""
    totals = clustered.groupBy("cluster").agg(
        F.sum("monetary").alias("spend"), F.count("*").alias("size")
    )
    sort_key = ratio_sort_key(col("spend") * 10**4, "size")
    ranked = with_row_number(
        materialize(totals.withColumn("mean", sort_key)),
        [desc("mean"), "cluster"],
        "rank",
    )
    predefined_name = try_element_at(text_array(SEGMENT_NAMES), col("rank").cast("int"))
    label = coalesce(predefined_name, concat(lit("Segment "), "rank")).alias(
        "segment_label"
    )
    return lookup(
        clustered, ranked.select("cluster", label, "size"), ["cluster"], counts="size"
    )
