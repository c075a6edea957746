"""Revenue by country, product and calendar period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import forecast, reports
from tillhouse.plans import mining
from tillhouse.queries.common import cast_decimals_to_double, open_store, read_sales


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line, customer and product counts, total revenue and the date range."""
    return cast_decimals_to_double(
        reports.warehouse_summary(read_sales(spark, data_dir))
    )


def revenue_by_country(
    spark: SparkSession, data_dir: str, limit: int | None = 20
) -> DataFrame:
    """Return the top countries by revenue, with order counts and percentage of the top country's revenue."""
    return cast_decimals_to_double(
        reports.revenue_by_country(read_sales(spark, data_dir), limit)
    )


def top_products(
    spark: SparkSession, data_dir: str, limit: int | None = 10
) -> DataFrame:
    """Return the top products by revenue, with units sold."""
    return cast_decimals_to_double(
        reports.top_products(read_sales(spark, data_dir), limit)
    )


def top_descriptions(
    spark: SparkSession, data_dir: str, limit: int | None = 15
) -> DataFrame:
    """Return the top product descriptions by revenue, grouping stock codes that share a description."""
    return cast_decimals_to_double(
        reports.top_descriptions(read_sales(spark, data_dir), limit)
    )


def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and compute the cumulative revenue share."""
    return cast_decimals_to_double(
        reports.product_revenue_ranking(read_sales(spark, data_dir))
    )


def top_products_by_country_month(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue for each country and month."""
    return cast_decimals_to_double(
        reports.top_products_by_country_month(read_sales(spark, data_dir), limit)
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and min-max scaled revenue per month."""
    return cast_decimals_to_double(reports.monthly_revenue(read_sales(spark, data_dir)))


def daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored daily revenue series used for forecasting."""
    series = forecast.build_revenue_series(read_sales(spark, data_dir))
    return cast_decimals_to_double(
        open_store(spark, output_dir).replace(mining.DAILY_REVENUE, series)
    )


def weekday_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue across all years into one row per weekday and calendar month."""
    daily = reports.compute_daily_revenue(read_sales(spark, data_dir).lines)
    return cast_decimals_to_double(reports.compute_weekday_month_revenue(daily))


def weekday_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue, in thousands, into a weekday-by-month matrix aggregated across all years."""
    return reports.pivot_weekday_month_revenue(
        reports.compute_daily_revenue(read_sales(spark, data_dir).lines)
    )
