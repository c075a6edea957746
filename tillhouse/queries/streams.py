"""Streaming jobs that process all available input in a data directory and then stop.

Rerunning a job with the same ``output_dir`` resumes it and processes only new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.common import (
    cast_decimals_to_double,
    read_clean_lines,
    read_segment_labels,
    open_store,
)
from tillhouse.sources.archive import restore_files
from tillhouse.sources.tables import read_table, stream_table
from tillhouse.streaming import countries, csv_files, invoices, pairs, segments, totals


def _stream_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "invoice_lines")


def _stream_invoice_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "invoice_updates")


def stream_load_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each CSV export exactly once from a file stream and return a summary per file."""
    store = open_store(spark, output_dir)
    landing_dir = restore_files(
        read_table(spark, data_dir, "export_files"), f"{store.root}/landing"
    )
    csv_files.ingest_new_files(landing_dir, store).catch_up()
    return cast_decimals_to_double(csv_files.summarize_loaded_files(store))


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily revenue from the invoice line stream, including arbitrarily late data."""
    store = open_store(spark, output_dir)
    totals.track_daily_revenue(_stream_invoice_lines(spark, data_dir), store).catch_up()
    return cast_decimals_to_double(totals.DAILY_REVENUE.read(store))


def stream_customer_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each customer's country and RFM metrics from the invoice line stream."""
    store = open_store(spark, output_dir)
    totals.track_customers(_stream_invoice_lines(spark, data_dir), store).catch_up()
    return cast_decimals_to_double(totals.get_current_customer_metrics(store))


def stream_top_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the top products per four-week sliding window from the invoice line stream."""
    store = open_store(spark, output_dir)
    totals.track_product_windows(
        _stream_invoice_lines(spark, data_dir), store
    ).catch_up()
    return cast_decimals_to_double(totals.get_current_top_products(store))


def stream_product_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update frequent product pairs incrementally, handling invoices that span micro-batches."""
    store = open_store(spark, output_dir)
    pairs.track_pairs(_stream_invoice_lines(spark, data_dir), store).catch_up()
    return store.read(pairs.PRODUCT_PAIRS)


def stream_adapt_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment customers using centroids initialized from the stored segments and updated incrementally."""
    store = open_store(spark, output_dir)
    segments.track_segments(
        _stream_invoice_lines(spark, data_dir),
        read_segment_labels(spark, data_dir),
        store,
    ).catch_up()
    return cast_decimals_to_double(segments.get_current_segments(store))


def stream_route_late_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the update feed and route each line as on time, late or rejected."""
    store = open_store(spark, output_dir)
    invoices.route_updates(_stream_invoice_updates(spark, data_dir), store).catch_up()
    routed_lines = invoices.ROUTED_LINES.read(store)
    return routed_lines.select(
        "line_id", "invoice_no", "received_at", "route", "days_late"
    )


def stream_upsert_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert invoices from the update feed and return the latest version of each."""
    store = open_store(spark, output_dir)
    invoices.track_invoices(_stream_invoice_updates(spark, data_dir), store).catch_up()
    return cast_decimals_to_double(invoices.INVOICES.read(store))


def stream_revenue_by_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update revenue and order counts per country as invoices are added, corrected and voided."""
    store = open_store(spark, output_dir)
    countries.track_country_revenue(
        read_clean_lines(spark, data_dir),
        _stream_invoice_updates(spark, data_dir),
        store,
    ).catch_up()
    return cast_decimals_to_double(countries.get_current_country_revenue(store))
