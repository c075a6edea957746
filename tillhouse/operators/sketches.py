"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
)

from tillhouse.cluster.distribution import get_shuffle_partitions
from tillhouse.functions.calendar import month_start, period_label
from tillhouse.functions.exact import ratio_at_least
from tillhouse.functions.literals import is_one_of, text_array
from tillhouse.operators.sales import Sales

# 2^14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def build_order_sketches(sales: Sales) -> DataFrame:
    """Return exact revenue and HyperLogLog sketches of orders and customers per country and month."""
    month = month_start("full_date").alias("month")
    # Hash first because HLL sketches ignore empty strings, which are valid invoice numbers.
    invoice_hash = when(isnotnull("invoice_no"), xxhash64("invoice_no"))
    # Sketches are built map-side, so invoice numbers are never shuffled.
    customer_months = sales.lines.groupBy("customer_key", month).agg(
        F.sum("line_revenue").alias("revenue"),
        hll_sketch_agg(invoice_hash, _REGISTER_BITS).alias("orders"),
    )
    sketches = (
        sales.with_customer(customer_months, "customer_id", "country", even=True)
        .groupBy("country", "month")
        .agg(
            F.sum("revenue").alias("revenue"),
            hll_union_agg("orders").alias("orders"),
            hll_sketch_agg("customer_id", _REGISTER_BITS).alias("customers"),
        )
    )
    return sketches.withColumn("period", period_label("month")).drop("month")


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Return revenue and estimated order and customer counts for each level of the country/month cube."""
    levels = text_array(["country_month", "country", "month", "all"])
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("orders", "customers")
    ]
    cube_totals = sketches.cube("country", "period").agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        F.sum("revenue").alias("revenue"),
        *estimates,
    )
    return cube_totals.select(
        "level", "country", "period", "revenue", "orders", "customers"
    )


def approx_rfm_quartiles(sales: Sales, accuracy: int = 10_000) -> DataFrame:
    """Estimate the RFM quartiles with a relative rank error of at most 1 / ``accuracy``."""

    def build_quartiles_sql(expression: str) -> str:
        return f"percentile_approx(double({expression}), array(0.25, 0.5, 0.75), {accuracy})"

    # Recency is the snapshot date (latest sale + 1 day) minus the last purchase; one pass aggregates both.
    summary = sales.customer_totals().selectExpr(
        "max(unix_date(last_purchase)) + 1 AS snapshot",
        f"{build_quartiles_sql('-unix_date(last_purchase)')} AS days",
        f"{build_quartiles_sql('frequency')} AS frequency",
        f"{build_quartiles_sql('monetary')} AS monetary",
    )
    unpivot_sql = """
        explode(map('recency_days', transform(days, day -> snapshot + day),
                    'frequency', frequency, 'monetary', monetary)) AS (metric, edges)"""
    return (
        summary.selectExpr(unpivot_sql)
        .selectExpr("metric", "posexplode(edges) AS (index, edge)")
        .selectExpr("metric", "index + 1 AS quartile", "edge")
    )


def frequent_products(sales: Sales, min_share: float = 0.002) -> DataFrame:
    """Return exact counts for stock codes found on at least ``min_share`` of lines with a non-null code.

    The first pass finds candidates using about 1 / ``min_share`` counters, with no false negatives.
    The second pass counts the candidates and groups all other codes into one bucket for the total.
    """
    codes = sales.with_product(sales.lines, "stock_code").select("stock_code").dropna()
    # A single task merges the sketches, so build one per shuffle partition rather than per input block.
    coalesced = codes.coalesce(get_shuffle_partitions(codes.sparkSession))
    (candidates,) = coalesced.freqItems(["stock_code"], min_share).first()
    candidate_code = when(is_one_of("stock_code", candidates), col("stock_code")).alias(
        "stock_code"
    )
    return (
        codes.groupBy(candidate_code)
        .agg(count("*").alias("line_count"))
        .withColumn("lines", expr("sum(line_count) OVER ()"))
        .filter(
            isnotnull("stock_code") & ratio_at_least("line_count", "lines", min_share)
        )
        .drop("lines")
    )
