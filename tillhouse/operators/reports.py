"""Revenue reports by country, product and calendar period. Monetary amounts stay exact decimals.

Rankings break ties by name ascending, nulls last. Unpartitioned windows are only used on small
inputs: a top-N result or one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    substring,
    weekday,
    year,
)

from tillhouse.cluster.grouping import aggregate_high_cardinality
from tillhouse.cluster.scratch import materialize
from tillhouse.functions.calendar import (
    MONTH_NAMES,
    day_name,
    month_name,
    month_start,
    period_label,
)
from tillhouse.functions.exact import ratio, rounded_ratio
from tillhouse.operators.ordering import with_running_totals, top_n, top_n_per_group
from tillhouse.operators.sales import Sales


def sum_revenue() -> Column:
    """Sum line revenue as ``revenue``."""
    return F.sum("line_revenue").alias("revenue")


def count_orders() -> Column:
    """Count distinct non-null invoice numbers as ``orders``."""
    return count_distinct("invoice_no").alias("orders")


def order_by_revenue(tiebreaker: str) -> list[Column]:
    """Return sort keys for revenue descending, then ``tiebreaker`` ascending with nulls last."""
    return [desc("revenue"), asc_nulls_last(tiebreaker)]


def percent_of_max(column: str) -> Column:
    """Express a column as a percentage of its maximum, to one decimal place. For small inputs only."""
    return rounded_ratio(col(column) * 100, F.max(column).over(Window.partitionBy()), 1)


def min_max_scale(column: str) -> Column:
    """Scale a column to [0, 1], or null if all values are equal. For small inputs only."""
    min_value, max_value = (
        agg_func(column).over(Window.partitionBy()) for agg_func in (F.min, F.max)
    )
    return ratio(col(column) - min_value, max_value - min_value)


def _sum_total_revenue() -> Column:
    return F.round(coalesce(F.sum("line_revenue"), lit(0)), 2).alias("total_revenue")


def _format_date_range(separator: str) -> Column:
    first_date, last_date = (
        agg_func("full_date").cast("string") for agg_func in (F.min, F.max)
    )
    return concat(first_date, lit(separator), last_date).alias("date_range")


def load_stats(sales: Sales) -> DataFrame:
    """Return one row of load statistics. A null stock code does not count as a product."""
    return sales.lines.agg(
        count("*").alias("total_rows_loaded"),
        count_distinct("full_date").alias("unique_dates"),
        _sum_total_revenue(),
        _format_date_range(" → "),
    ).select(
        "total_rows_loaded",
        sales.customers.agg(count("*")).scalar().alias("unique_customers"),
        sales.products.agg(count("stock_code")).scalar().alias("unique_products"),
        "unique_dates",
        "total_revenue",
        "date_range",
    )


def warehouse_summary(sales: Sales) -> DataFrame:
    """Return one row of summary metrics. Null stock codes count as one product."""
    has_null_product = (count("*") > count("product_key")).cast("int")
    return sales.lines.agg(
        count("*").alias("fact_lines"),
        count_distinct("customer_key").alias("customers"),
        (count_distinct("product_key") + has_null_product).alias("products"),
        _sum_total_revenue(),
        _format_date_range(" to "),
    )


def revenue_by_country(sales: Sales, limit: int | None = 20) -> DataFrame:
    """Return the top countries by revenue, attributing each sale to its customer's country."""
    invoices = sales.lines.groupBy("customer_key", "invoice_no").agg(
        F.sum("line_revenue").alias("line_revenue")
    )
    countries = (
        sales.with_customer(invoices, "country")
        .groupBy("country")
        .agg(sum_revenue(), count_orders())
    )
    return top_n(countries, order_by_revenue("country"), limit).select(
        "rank",
        "country",
        "revenue",
        "orders",
        percent_of_max("revenue").alias("pct_of_leader"),
    )


def top_products(sales: Sales, limit: int | None = 10) -> DataFrame:
    """Return the top stock codes by revenue, with units sold."""
    ranked = top_n(sales.product_totals(), order_by_revenue("stock_code"), limit)
    return ranked.select("rank", "stock_code", "description", "revenue", "units_sold")


def top_descriptions(
    sales: Sales, limit: int | None = 15, label_length: int = 35
) -> DataFrame:
    """Return the top product descriptions by revenue, truncated for display only after ranking."""
    descriptions = (
        sales.product_totals()
        .groupBy("description")
        .agg(F.sum("revenue").alias("revenue"))
    )
    label = substring("description", 1, label_length).alias("description")
    return top_n(descriptions, order_by_revenue("description"), limit).select(
        "rank", label, "revenue"
    )


def product_revenue_ranking(sales: Sales) -> DataFrame:
    """Rank all products by revenue and add the cumulative revenue share."""
    columns = ["stock_code", "description", "revenue", "units_sold"]
    products = materialize(sales.product_totals().select(*columns))
    increments = {"rank": lit(1), "cumulated": col("revenue")}
    return with_running_totals(
        products, order_by_revenue("stock_code"), increments
    ).select(
        "rank",
        *columns,
        ratio("cumulated", "cumulated_total").alias("cumulative_share"),
    )


def top_products_by_country_month(sales: Sales, limit: int = 10) -> DataFrame:
    """Return the top products per country and month, with their share of the group's revenue."""
    group_keys = ["country", "month"]
    lines = sales.lines.select(
        "customer_key",
        "product_key",
        month_start("full_date").alias("month"),
        "quantity",
        "line_revenue",
    )
    enriched = sales.with_product(sales.with_customer(lines, "country"), "stock_code")
    units = F.sum("quantity").alias("units_sold")
    by_product = aggregate_high_cardinality(
        enriched, [*group_keys, "stock_code", "product_key"], sum_revenue(), units
    )
    subtotals = by_product.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in ("revenue", "units_sold"))
    )
    totals = by_product.withColumn("rolled_up", lit(0)).unionByName(
        subtotals.withColumn("rolled_up", lit(1)), allowMissingColumns=True
    )
    # Rank each group's subtotal row ahead of its products so that one pass returns both.
    ranked = top_n_per_group(
        totals,
        group_keys,
        [desc("rolled_up"), *order_by_revenue("stock_code")],
        limit + 1,
    )
    share = ratio("revenue", F.max("revenue").over(Window.partitionBy(*group_keys)))
    products = ranked.withColumn("revenue_share", share).filter("rolled_up = 0")
    return sales.with_product(products, "description", even=True).select(
        "country",
        period_label("month").alias("period"),
        (col("rank") - 1).alias("rank"),
        "stock_code",
        "description",
        "revenue",
        "units_sold",
        "revenue_share",
    )


def monthly_revenue(sales: Sales) -> DataFrame:
    """Return revenue and order counts for each month with sales, in chronological order."""
    months = sales.lines.groupBy(month_start("full_date").alias("start")).agg(
        sum_revenue(), count_orders()
    )
    return months.select(
        year("start").alias("year"),
        F.month("start").alias("month"),
        month_name("start").alias("month_name"),
        period_label("start").alias("period"),
        "revenue",
        "orders",
        min_max_scale("revenue").alias("scaled_revenue"),
    ).orderBy("year", "month")


def compute_daily_revenue(lines: DataFrame, *by: str) -> DataFrame:
    """Return ``daily_revenue`` for each ``by`` group and date with sales."""
    return lines.groupBy(*by, "full_date").agg(
        F.sum("line_revenue").alias("daily_revenue")
    )


def compute_weekday_month_revenue(daily_revenue: DataFrame) -> DataFrame:
    """Sum revenue by weekday and month of year, across all years."""
    return daily_revenue.groupBy(
        weekday("full_date").alias("day_of_week"),
        day_name("full_date").alias("day_name"),
        F.month("full_date").alias("month"),
        month_name("full_date").alias("month_name"),
    ).agg(F.sum("daily_revenue").alias("revenue"))


def pivot_weekday_month_revenue(
    daily_revenue: DataFrame, unit: int = 1000
) -> DataFrame:
    """Pivot revenue, divided by ``unit``, to weekday rows and month columns. Cells without sales are null."""
    month_columns = [
        expr(
            f"double(sum(daily_revenue) FILTER (WHERE month(full_date) = {month})) / {unit}"
        ).alias(name.lower())
        for month, name in enumerate(MONTH_NAMES, start=1)
    ]
    by_weekday = daily_revenue.groupBy(
        weekday("full_date").alias("day_of_week"),
        day_name("full_date").alias("day_name"),
    )
    return by_weekday.agg(*month_columns).orderBy("day_of_week")
