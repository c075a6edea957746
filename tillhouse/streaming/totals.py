"""Running totals over a stream of invoice lines.

Late-arriving sales are always counted, so there is no watermark. Spark's state store holds one row
per day or per customer, never the lines themselves. Totals per product and window have high
cardinality and grow without bound, so they are kept only in their stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_sub, explode, min_by, weekday

from tillhouse.operators.cleaning import filter_valid_sales
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.reports import order_by_revenue, sum_revenue
from tillhouse.operators.rfm import METRICS, with_recency
from tillhouse.operators.sales import CUSTOMER_TOTALS
from tillhouse.operators.star import Aggregate
from tillhouse.sources.store import Transaction, Snapshot, TableStore
from tillhouse.streaming.sink import StreamJob
from tillhouse.streaming.tables import UpsertTable, AdditiveTable

DAILY_REVENUE = UpsertTable("daily_revenue", ["full_date"])
CUSTOMERS = UpsertTable("customer_totals", ["customer_id"])
PRODUCT_WINDOWS = AdditiveTable("product_window_totals", ["window_start", "stock_code"])


def track_daily_revenue(lines: DataFrame, store: TableStore) -> StreamJob:
    """Maintain ``DAILY_REVENUE``, updating a day's totals whenever a late line arrives for it."""
    sales_by_day = filter_valid_sales(lines).groupBy("full_date")
    totals = sales_by_day.agg(
        F.sum("line_revenue").alias("daily_revenue"), count("*").alias("line_count")
    )
    return StreamJob(totals, store, DAILY_REVENUE.upsert, "update", state_grows=False)


def customer_totals(lines: DataFrame) -> DataFrame:
    """Compute running totals per customer. A customer's first sale may arrive out of order."""
    country = min_by("country", "src_order").alias("country")
    totals = (
        filter_valid_sales(lines)
        .groupBy("customer_id")
        .agg(country, *map(Aggregate.of_lines, CUSTOMER_TOTALS))
    )
    return totals.withColumn("customer_id", col("customer_id").cast("string"))


def track_customers(lines: DataFrame, store: TableStore) -> StreamJob:
    """Maintain ``CUSTOMERS``, which ``get_current_customer_metrics`` reads."""
    return StreamJob(customer_totals(lines), store, CUSTOMERS.upsert, "update")


def get_current_customer_metrics(snapshot: Snapshot) -> DataFrame:
    """Return each customer's metrics. Recency is computed on read, so it stays current without a rewrite."""
    customers = with_recency(CUSTOMERS.read(snapshot))
    return customers.select("customer_id", "country", "last_purchase", *METRICS)


def track_product_windows(
    lines: DataFrame, store: TableStore, weeks: int = 4
) -> StreamJob:
    """Maintain ``PRODUCT_WINDOWS`` for sliding windows of ``weeks`` weeks that start every Monday."""

    def update_window_totals(change: Transaction, sales: DataFrame) -> None:
        # Pre-aggregate by week so that far fewer rows are exploded into windows.
        week_start = date_sub("full_date", weekday("full_date")).alias("monday")
        weekly_totals = sales.groupBy(week_start, "stock_code").agg(
            sum_revenue(), F.sum("quantity").alias("units_sold")
        )
        window_starts = array(
            *(date_sub("monday", 7 * week_offset) for week_offset in range(weeks))
        )
        PRODUCT_WINDOWS.add(
            change,
            weekly_totals.withColumn("window_start", explode(window_starts)).drop(
                "monday"
            ),
        )

    sales = filter_valid_sales(lines).select(
        "full_date", "stock_code", "quantity", "line_revenue"
    )
    return StreamJob(sales, store, update_window_totals, "append")


def get_current_top_products(snapshot: Snapshot, limit: int = 10) -> DataFrame:
    """Return the top stock codes by revenue for each window, including incomplete windows."""
    totals = PRODUCT_WINDOWS.read(snapshot)
    top_products = top_n_per_group(
        totals, ["window_start"], order_by_revenue("stock_code"), limit
    )
    return top_products.select(
        "window_start", "rank", "stock_code", "revenue", "units_sold"
    )
