"""Approximate aggregations with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import sketches
from tillhouse.plans import mining
from tillhouse.queries.common import cast_decimals_to_double, open_store, read_sales


def approx_order_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store sketches per country and month, and estimate order and customer counts at each rollup level."""
    order_sketches = sketches.build_order_sketches(read_sales(spark, data_dir))
    stored_sketches = open_store(spark, output_dir).replace(
        mining.ORDER_SKETCHES, order_sketches
    )
    return cast_decimals_to_double(sketches.roll_up_sketches(stored_sketches))


def approx_rfm_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each RFM metric without sorting the customers."""
    return sketches.approx_rfm_quartiles(read_sales(spark, data_dir))


def approx_frequent_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent products in the sales lines without keeping a counter per product."""
    return sketches.frequent_products(read_sales(spark, data_dir), min_share)
