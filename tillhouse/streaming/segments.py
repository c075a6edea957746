"""Customer segmentation with centroids updated incrementally from a sales stream.

Each batch runs a few k-means iterations, warm-started from the previous centroids. The iterations
cover all customers: recency also increases for inactive customers, and fitting only a batch's
buyers would bias every centroid towards a recency of one day. Centroids are stored in original
units (days, lines and currency), since the z-score scaling changes from batch to batch.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.cluster.concurrency import run_concurrently
from tillhouse.cluster.scratch import cached
from tillhouse.operators import segments
from tillhouse.operators.kmeans import fit_centres
from tillhouse.operators.rfm import METRICS, with_recency
from tillhouse.operators.scaling import Scaler
from tillhouse.operators.seeding import initialize_centres
from tillhouse.operators.segments import FEATURES, SEGMENT_NAMES
from tillhouse.sources.store import Transaction, TableStore
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.streaming.sink import StreamJob
from tillhouse.streaming.tables import UpsertTable
from tillhouse.streaming.totals import CUSTOMERS, customer_totals

# Each customer's cluster, label and previous label, and the batch in which the assignment last changed.
CUSTOMER_LABELS = UpsertTable("customer_labels", ["customer_id"])
CENTROIDS = "segment_centres"
_CENTROID_SCHEMA = "cluster int, recency_days double, frequency double, monetary double"
_NUM_CLUSTERS = len(SEGMENT_NAMES)


def track_segments(
    lines: DataFrame,
    labels: DataFrame,
    store: TableStore,
    steps: int = 3,
    seed: int = 42,
) -> StreamJob:
    """Maintain ``CENTROIDS`` and ``CUSTOMER_LABELS``; each batch writes only changed assignments.

    Centroids start at the segment means of the customers in ``labels``, with ``steps`` iterations per batch.
    """

    def process_batch(change: Transaction, updated_totals: DataFrame) -> None:
        CUSTOMERS.upsert(change, updated_totals)
        with cached(CUSTOMERS.read(change)) as customers:
            update_segments(
                change, with_recency(customers).select("customer_id", *METRICS)
            )

    def update_segments(change: Transaction, metrics: DataFrame) -> None:
        scaler = Scaler.fit(metrics, METRICS)
        points = scaler.standardize(metrics, FEATURES)
        initial_centroids = {
            _NUM_CLUSTERS: _get_initial_centroids(change, scaler, points, labels, seed)
        }
        model = fit_centres(
            points, FEATURES, initial_centroids, max_steps=steps + 1, refill_empty=True
        )

        def write_centroids() -> None:
            rows = [
                (i, *centroid)
                for i, centroid in enumerate(
                    scaler.unscaled(model[_NUM_CLUSTERS]).tolist()
                )
            ]
            change.replace(
                CENTROIDS,
                create_local_dataframe(change.spark, rows, _CENTROID_SCHEMA).coalesce(
                    1
                ),
            )

        def upsert_labels() -> None:
            CUSTOMER_LABELS.upsert(
                change,
                _get_changed_assignments(
                    change, segments.assign_segments(points, model), labels
                ),
            )

        run_concurrently(change.spark, write_centroids, upsert_labels)

    return StreamJob(customer_totals(lines), store, process_batch, "update")


def get_current_segments(store: TableStore) -> DataFrame:
    """Return each customer's metrics, cluster, label and ``previous_label`` from before the last batch.

    For customers first seen in that batch, ``previous_label`` comes from the stream's initial labels.
    """
    previous_label = expr(
        f"if(moved_in = {store.last_batch}, previous_label, segment_label) AS previous_label"
    )
    labelled = with_recency(CUSTOMERS.read(store)).join(
        CUSTOMER_LABELS.read(store), "customer_id"
    )
    return labelled.select(
        "customer_id", *METRICS, "cluster", "segment_label", previous_label
    )


def _get_changed_assignments(
    change: Transaction, assignments: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return customers who are new, or whose cluster or label differs from the stored one."""
    assignments = assignments.select("customer_id", "cluster", "segment_label")
    existing = (
        CUSTOMER_LABELS.read(change).select(*assignments.columns)
        if CUSTOMER_LABELS.name in change
        else assignments.limit(0)
    )
    joined = assignments.join(
        existing.toDF("customer_id", "old_cluster", "old_label"), "customer_id", "left"
    )
    changed_assignments = joined.filter(
        "NOT (cluster <=> old_cluster AND segment_label <=> old_label)"
    )
    return segments.with_labels(
        changed_assignments, labels, "left", "given_label"
    ).selectExpr(
        *assignments.columns,
        "coalesce(old_label, given_label) AS previous_label",
        f"{change.batch}L AS moved_in",
    )


def _get_initial_centroids(
    change: Transaction, scaler: Scaler, points: DataFrame, labels: DataFrame, seed: int
) -> np.ndarray:
    """Return the stored centroids if complete, falling back to the segment means, then to seeding."""
    if CENTROIDS in change:
        stored_centroids = sorted(change.read(CENTROIDS).collect())
        if len(stored_centroids) == _NUM_CLUSTERS:
            return scaler.scaled(np.array(stored_centroids)[:, 1:])
    valid_labels = labels.filter(col("segment_label").isin(*SEGMENT_NAMES))
    _, means = segments.collect_centres(
        segments.compute_segment_centres(points, valid_labels)
    )
    return (
        means
        if len(means) == _NUM_CLUSTERS
        else initialize_centres(points, FEATURES, [_NUM_CLUSTERS], seed)[_NUM_CLUSTERS]
    )
