"""Customer metrics, scores and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cohorts, rfm, segment_reports, segments
from tillhouse.operators.segments import CONVERGENCE_TOLERANCE
from tillhouse.plans import mining
from tillhouse.queries.common import (
    cast_decimals_to_double,
    read_segment_labels,
    open_store,
    read_sales,
)
from tillhouse.sources.tables import read_table


def _load_rfm_metrics(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    return rfm.compute_rfm_metrics(read_sales(spark, data_dir), *extra_cols)


def _load_labelled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.with_labels(
        _load_rfm_metrics(spark, data_dir), read_segment_labels(spark, data_dir)
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) metrics and quartile scores per customer."""
    return cast_decimals_to_double(
        rfm.with_rfm_scores(_load_rfm_metrics(spark, data_dir))
    )


def rfm_scores_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores within each country so that small markets get their own quartiles."""
    return cast_decimals_to_double(
        rfm.with_rfm_scores(
            _load_rfm_metrics(spark, data_dir, "country"), by=["country"]
        )
    )


def rfm_score_migration(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Count customers per RFM score transition over the last ``days`` days."""
    return cast_decimals_to_double(
        rfm.score_migration(read_sales(spark, data_dir), days)
    )


def monthly_rfm_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute month-end RFM metrics per customer and overwrite the snapshot table."""
    snapshots = rfm.monthly_snapshots(read_sales(spark, data_dir))
    return cast_decimals_to_double(
        open_store(spark, output_dir).replace(mining.RFM_SNAPSHOTS, snapshots)
    )


def standardize_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each customer's RFM metrics to z-scores for use as clustering features."""
    return segments.standardize(_load_rfm_metrics(spark, data_dir)).select(
        "customer_id", *segments.FEATURES
    )


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 4,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> DataFrame:
    """Score all customers, cluster them into labelled segments and overwrite the segment table."""
    store = open_store(spark, output_dir)
    return cast_decimals_to_double(
        mining.segment_customers(
            store, read_sales(spark, data_dir), clusters, tolerance=tolerance
        )
    )


def compare_segment_counts(
    spark: SparkSession, data_dir: str, tolerance: float = CONVERGENCE_TOLERANCE
) -> DataFrame:
    """Compare segment profiles for 3, 4, 5 and 6 clusters to help choose the cluster count."""
    return segments.compare_segment_counts(
        _load_rfm_metrics(spark, data_dir), tolerance=tolerance
    )


def assign_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unlabelled customer to the existing segment with the nearest centroid."""
    return segments.assign_unlabelled(
        _load_rfm_metrics(spark, data_dir), read_segment_labels(spark, data_dir)
    )


def refine_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-cluster all customers, initializing from the stored segments, and return old and new labels."""
    return segments.refine_segments(
        _load_rfm_metrics(spark, data_dir), read_segment_labels(spark, data_dir)
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, mean RFM metrics and total spend per segment."""
    return cast_decimals_to_double(
        segment_reports.segment_summary(_load_labelled_metrics(spark, data_dir))
    )


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of customers across segments, with mean RFM metrics per segment."""
    return cast_decimals_to_double(
        segment_reports.compute_segment_distribution(
            _load_labelled_metrics(spark, data_dir)
        )
    )


def rfm_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weighted point per segmented customer for the recency vs. spend scatter plot."""
    return cast_decimals_to_double(
        segment_reports.build_scatter_points(_load_labelled_metrics(spark, data_dir))
    )


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and active customers by month and segment."""
    sales = read_sales(spark, data_dir)
    labels = read_segment_labels(spark, data_dir)
    return cast_decimals_to_double(
        segment_reports.compute_segment_monthly_revenue(sales, labels)
    )


def customer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's country, plus RFM metrics and segment label for segmented customers."""
    customers = _load_rfm_metrics(spark, data_dir, "country")
    segmented = segments.with_labels(customers, read_segment_labels(spark, data_dir))
    return cast_decimals_to_double(
        segment_reports.get_customer_details(customers, segmented)
    )


def lookup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all customer search requests in a single batch."""
    requests = read_table(spark, data_dir, "customer_lookups")
    return segment_reports.resolve_customer_lookups(
        requests, customer_details(spark, data_dir)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative spend over time for each monthly acquisition cohort."""
    return cast_decimals_to_double(
        cohorts.compute_cohort_retention(read_sales(spark, data_dir))
    )
