"""Build, query and update the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import forecast, quality, reports, star
from tillhouse.plans import channels, incremental, mining, warehouse
from tillhouse.queries.common import (
    cast_decimals_to_double,
    read_clean_lines,
    open_store,
    read_sales,
)
from tillhouse.sources.tables import read_table

QUARTERLY_METRICS = """
    SELECT year, quarter, country,
           double(sum(line_revenue)) AS revenue,
           sum(quantity) AS units,
           count(DISTINCT invoice_no) AS orders,
           count(DISTINCT customer_id) AS customers,
           count(DISTINCT description) AS distinct_items
    FROM flat_sales
    GROUP BY year, quarter, country
"""


def build_dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the date dimension with calendar attributes for each date that has a sale."""
    dim_date = star.build_date_dimension(read_clean_lines(spark, data_dir))
    return open_store(spark, output_dir).replace(star.DIM_DATE, dim_date)


def build_dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the customer dimension, using consecutive surrogate keys and first-seen countries."""
    dim_customer = star.build_member_dimension(
        read_clean_lines(spark, data_dir), star.CUSTOMER
    )
    return open_store(spark, output_dir).replace(star.CUSTOMER.table, dim_customer)


def build_dim_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the product dimension, using consecutive surrogate keys and first-seen descriptions."""
    dim_product = star.build_member_dimension(
        read_clean_lines(spark, data_dir), star.PRODUCT
    )
    return open_store(spark, output_dir).replace(star.PRODUCT.table, dim_product)


def build_fact_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the sales fact table and the dimensions it references."""
    store = open_store(spark, output_dir)
    warehouse.store_star(store, read_clean_lines(spark, data_dir))
    return warehouse.read_facts(store)


def star_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the star schema and return denormalized sales with all dimension attributes."""
    store = open_store(spark, output_dir)
    warehouse.store_star(store, read_clean_lines(spark, data_dir))
    return warehouse.read_flat_sales(store)


def query_stored_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sql: str = QUARTERLY_METRICS,
) -> DataFrame:
    """Write the star schema and run ``sql`` against it. Defaults to quarterly metrics per country."""
    store = open_store(spark, output_dir)
    warehouse.store_star(store, read_clean_lines(spark, data_dir))
    return warehouse.run_sql(store, sql)


def first_seen_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales whose country or description differs from the first-seen value used in reports."""
    return cast_decimals_to_double(
        quality.find_dimension_conflicts(read_clean_lines(spark, data_dir))
    )


def merge_invoice_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales table, then merge in new, late, corrected and voided invoices from the update feed."""
    store = open_store(spark, output_dir)
    incremental.store_sales(store, read_clean_lines(spark, data_dir))
    incremental.merge_updates(store, read_table(spark, data_dir, "invoice_updates"))
    return store.read(incremental.SALES)


def upsert_dimension_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customer and product dimensions, then insert the feed's new members with new surrogate keys."""
    store = open_store(spark, output_dir)
    incremental.store_dimensions(store, read_clean_lines(spark, data_dir))
    return incremental.add_new_members(
        store, read_table(spark, data_dir, "invoice_updates")
    )


def refresh_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily revenue, restate it from the update feed, and return each day's old and new values."""
    store = open_store(spark, output_dir)
    store.replace(
        mining.DAILY_REVENUE, forecast.build_revenue_series(read_sales(spark, data_dir))
    )
    updates = read_table(spark, data_dir, "invoice_updates")
    return cast_decimals_to_double(
        incremental.refresh_daily_revenue(
            store, read_clean_lines(spark, data_dir), updates
        )
    )


def revenue_by_country_after_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int | None = 20,
) -> DataFrame:
    """Write the sales and dimension tables, merge in the update feed, and rank countries by revenue."""
    store = open_store(spark, output_dir)
    sales = read_clean_lines(spark, data_dir)
    incremental.store_dimensions(store, sales)
    incremental.store_sales(store, sales)
    incremental.apply_updates(store, read_table(spark, data_dir, "invoice_updates"))
    return cast_decimals_to_double(
        reports.revenue_by_country(incremental.read_updated_sales(store), limit)
    )


def merge_sales_channels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the star schema, load the CSV exports into it, and summarize customer purchases by channel."""
    store = open_store(spark, output_dir)
    warehouse.store_star(store, read_clean_lines(spark, data_dir), channels.HISTORY)
    channels.add_exports(store, read_table(spark, data_dir, "export_files"))
    return cast_decimals_to_double(channels.summarize_purchases_by_channel(store))
