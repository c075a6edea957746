"""Incremental jobs that apply the update feed to stored tables without a full reload.

Each job commits atomically and is idempotent, so retries and accidental reruns are safe.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillhouse.cluster.concurrency import run_concurrently
from tillhouse.cluster.distribution import lookup
from tillhouse.cluster.scratch import scratch_scope, stage
from tillhouse.operators import updates as feed
from tillhouse.operators.cleaning import filter_valid_sales
from tillhouse.operators.sales import StarSales
from tillhouse.operators.star import (
    CUSTOMER,
    PRODUCT,
    Dimension,
    build_member_dimension,
)
from tillhouse.operators.trend import index_series
from tillhouse.plans.mining import DAILY_REVENUE
from tillhouse.sources.store import Snapshot, TableStore

SALES = "sales_line"
APPLIED_VERSIONS = "applied_versions"

# Versions are tracked per merge key: the invoice number, or the line ID if the invoice number is null.
_MERGE_KEY_SQL = "coalesce('invoice ' || invoice_no, 'line ' || line_id) AS subject"


def _to_storage_schema(
    sales: DataFrame, origin: str, source_id_column: str
) -> DataFrame:
    return sales.selectExpr(
        f"'{origin}' AS origin",
        f"{source_id_column} AS source_id",
        "invoice_no",
        "full_date",
        "CAST(customer_id AS STRING)",
        "stock_code",
        "quantity",
        "unit_price",
        "line_revenue",
    )


def _build_month_key() -> Column:
    return expr("year(full_date) * 100 + month(full_date)")


def store_sales(store: TableStore, sales: DataFrame) -> None:
    """Overwrite the sales table, partitioned by month, and clear the log of applied versions."""
    with store.change() as txn:
        txn.replace(
            SALES, _to_storage_schema(sales, "history", "src_order"), _build_month_key()
        )
        txn.clear(APPLIED_VERSIONS, "subject string, received_at timestamp_ntz")


def merge_updates(store: TableStore, updates: DataFrame) -> None:
    """Upsert or delete whole invoices, rewriting only the affected month partitions.

    Applied versions are tracked so that duplicate and stale versions are ignored and cannot
    restore a voided invoice.
    """
    with scratch_scope():
        pending_lines = stage(
            _filter_unapplied_updates(
                feed.get_current_lines(updates), store.read(APPLIED_VERSIONS)
            )
        )
        if pending_lines.isEmpty():
            return
        updated_invoices = pending_lines.select("invoice_no").dropna().distinct()
        new_sales = _to_storage_schema(
            filter_valid_sales(pending_lines), "update", "line_id"
        )
        affected_months = _get_affected_months(
            store.read(SALES), updated_invoices, new_sales
        )
        unchanged_sales = lookup(
            store.read(SALES, affected_months), updated_invoices, ["invoice_no"], "anti"
        )
        with store.change() as txn:
            run_concurrently(
                store.spark,
                lambda: txn.replace_partitions(
                    SALES,
                    unchanged_sales.union(new_sales),
                    _build_month_key(),
                    affected_months,
                ),
                lambda: txn.append(
                    APPLIED_VERSIONS,
                    pending_lines.select("subject", "received_at").distinct(),
                ),
            )


def _filter_unapplied_updates(
    lines: DataFrame, applied_versions: DataFrame
) -> DataFrame:
    latest_versions = applied_versions.groupBy("subject").agg(
        F.max("received_at").alias("applied")
    )
    joined = lookup(
        lines.selectExpr("*", _MERGE_KEY_SQL), latest_versions, ["subject"], "left"
    )
    return joined.filter("applied IS NULL OR received_at > applied").drop("applied")


def _get_affected_months(
    existing_sales: DataFrame, updated_invoices: DataFrame, new_sales: DataFrame
) -> set[str]:
    superseded_sales = lookup(
        existing_sales.select("invoice_no", "full_date"),
        updated_invoices,
        ["invoice_no"],
        "semi",
    )
    months = (
        superseded_sales.select(_build_month_key())
        .union(new_sales.select(_build_month_key()))
        .distinct()
    )
    return {str(month) for (month,) in months.collect()}


def store_dimensions(store: TableStore, sales: DataFrame) -> None:
    """Overwrite the customer and product dimensions."""
    with scratch_scope(), store.change() as txn:

        def write_dimension(dimension: Dimension) -> None:
            txn.replace(dimension.table, build_member_dimension(sales, dimension))

        run_concurrently(
            store.spark,
            partial(write_dimension, CUSTOMER),
            partial(write_dimension, PRODUCT),
        )


def add_new_members(store: TableStore, updates: DataFrame) -> DataFrame:
    """Append new customers and products from the feed, leaving existing dimension members unchanged.

    Returns all members of both dimensions, with ``is_new`` flagging those added by this call.
    """
    sales = feed.extract_feed_sales(updates)
    with scratch_scope(), store.change() as txn:

        def append_members(dimension: Dimension) -> DataFrame:
            existing_members = txn.read(dimension.table)
            new_members = txn.append(
                dimension.table,
                build_member_dimension(sales, dimension, existing_members),
            )
            members = existing_members.selectExpr("*", "false").union(
                new_members.selectExpr("*", "true")
            )
            renamed = members.toDF(
                "surrogate_key", "natural_key", "attribute", "is_new"
            )
            return renamed.select(lit(dimension.name).alias("dimension"), "*")

        customers, products = run_concurrently(
            store.spark,
            partial(append_members, CUSTOMER),
            partial(append_members, PRODUCT),
        )
    return customers.union(products)


def apply_updates(store: TableStore, updates: DataFrame) -> None:
    """Update the dimensions before the sales to preserve referential integrity."""
    add_new_members(store, updates)
    merge_updates(store, updates)


def read_updated_sales(snapshot: Snapshot) -> StarSales:
    """Read the stored sales and their dimensions for reporting and mining."""
    return StarSales(
        snapshot.read(SALES).withColumnsRenamed(
            {"customer_id": "customer_key", "stock_code": "product_key"}
        ),
        snapshot.read(CUSTOMER.table).withColumn("customer_key", col("customer_id")),
        snapshot.read(PRODUCT.table).withColumn("product_key", col("stock_code")),
    )


def refresh_daily_revenue(
    store: TableStore, sales: DataFrame, updates: DataFrame
) -> DataFrame:
    """Recompute stored revenue for days affected by the feed; return old and new values for all days.

    ``updates`` must contain the entire feed since the ``sales`` snapshot was taken.
    """
    previous_revenue = store.read(DAILY_REVENUE)
    with scratch_scope():
        restated = feed.restate_daily_revenue(sales, updates).selectExpr(
            "full_date", "daily_revenue AS new_revenue", "true AS restated"
        )
        merged = previous_revenue.join(restated, "full_date", "full").selectExpr(
            "full_date", "if(restated, new_revenue, daily_revenue) AS daily_revenue"
        )
        updated_revenue = store.replace(
            DAILY_REVENUE,
            index_series(merged.dropna()).select(*previous_revenue.columns),
        )
    return feed.compare_daily_revenue(previous_revenue, updated_revenue)
