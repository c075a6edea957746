"""Cohort analysis of customers grouped by the calendar month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from tillhouse.cluster.scratch import materialize
from tillhouse.functions.exact import ratio
from tillhouse.operators.reports import sum_revenue
from tillhouse.operators.sales import Sales


def compute_cohort_retention(sales: Sales) -> DataFrame:
    """Return one row per ``cohort`` and month, from its first month through the latest month with any sale.

    ``retention`` is the fraction of the cohort that purchased in the month, and ``value_per_customer`` is
    its cumulative revenue per member. Months without purchases have zero active customers and revenue.

    Lines are pre-aggregated by customer and month, so every window is bounded by the number of months.
    """
    month_index = expr("year(full_date) * 12 + month(full_date) - 1 AS month")
    customer_months = sales.lines.groupBy("customer_key", month_index).agg(
        F.sum("line_revenue").alias("line_revenue")
    )
    cohort_activity = materialize(
        customer_months.withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_key"))
        )
        .groupBy("first_month", "month")
        .agg(count("*").alias("active_customers"), sum_revenue())
    )
    month_spine = (
        cohort_activity.filter("month = first_month")
        .withColumn("last_month", cohort_activity.agg(F.max("month")).scalar())
        .selectExpr(
            "first_month",
            "active_customers AS cohort_size",
            "explode(sequence(first_month, last_month)) AS month",
        )
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("first_month").orderBy("month")
    )
    return (
        month_spine.join(cohort_activity, ["first_month", "month"], "left")
        .withColumns(
            {name: coalesce(name, lit(0)) for name in ("active_customers", "revenue")}
        )
        .select(
            expr(
                "format_string('%04d-%02d', first_month div 12, first_month % 12 + 1) AS cohort"
            ),
            expr("month - first_month AS months_since"),
            "cohort_size",
            "active_customers",
            ratio("active_customers", "cohort_size").alias("retention"),
            "revenue",
            ratio(cumulative_revenue, "cohort_size").alias("value_per_customer"),
        )
    )
