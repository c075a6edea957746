"""The star schema: three dimensions and a fact table with one row per sale.

Each customer's country and each product's description come from their first sale in source order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    min_by,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

from tillhouse.cluster.distribution import lookup
from tillhouse.cluster.scratch import materialize
from tillhouse.functions.calendar import date_key, day_name, month_name
from tillhouse.operators.ordering import with_row_number


class Dimension(NamedTuple):
    """The table and column names of a dimension with surrogate keys."""

    name: str
    table: str
    surrogate_key: str
    natural_key: str
    attribute: str


class Aggregate(NamedTuple):
    """A sum, minimum or maximum of a SQL expression that supports partial aggregation."""

    name: str
    function: str
    value: str

    def of_lines(self) -> Column:
        """Return the expression that aggregates sales lines."""
        return expr(f"{self.function}({self.value}) AS {self.name}")

    def of_parts(self) -> Column:
        """Return the expression that merges partial aggregates."""
        return expr(f"{self.function}({self.name}) AS {self.name}")


CUSTOMER = Dimension(
    "customer", "dim_customer", "customer_key", "customer_id", "country"
)
PRODUCT = Dimension(
    "product", "dim_product", "product_key", "stock_code", "description"
)
DIM_DATE = "dim_date"
FACT_TABLE = "fact_sales_line"
STAR_TABLES = (DIM_DATE, CUSTOMER.table, PRODUCT.table, FACT_TABLE)
#: Fact row counts per key, stored so that joins can split skewed keys without recounting.
KEY_COUNTS = "fact_key_counts"
KEYS = ("date_key", CUSTOMER.surrogate_key, PRODUCT.surrogate_key)
LINE_COUNT = Aggregate("line_count", "sum", "1")


def build_date_dimension(sales: DataFrame, counted: bool = False) -> DataFrame:
    """Build the date dimension, with one row per date that has sales.

    ``week`` is the ISO week, whereas ``year`` is the calendar year. ``day_of_week`` is 0 for Monday.
    If ``counted`` is true, include each date's ``line_count``.
    """
    daily_counts = sales.groupBy("full_date").agg(LINE_COUNT.of_lines())
    return daily_counts.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        year("full_date").alias("year"),
        quarter("full_date").alias("quarter"),
        month("full_date").alias("month"),
        month_name("full_date").alias("month_name"),
        weekofyear("full_date").alias("week"),
        weekday("full_date").alias("day_of_week"),
        day_name("full_date").alias("day_name"),
        *[LINE_COUNT.name] * counted,
    )


def get_first_seen_members(
    sales: DataFrame, dimension: Dimension, totals: Sequence[Aggregate] = ()
) -> DataFrame:
    """Return each member with the attribute and ``src_order`` of its first sale, plus its ``totals``.

    Pre-aggregating by key and attribute lets Spark use hash aggregation on the sales. Applying
    ``min_by`` to the string attribute directly would force a sort-based aggregation.
    """
    key = dimension.natural_key
    attribute = dimension.attribute
    totals = [Aggregate("src_order", "min", "src_order"), *totals]
    partial_totals = sales.groupBy(key, attribute).agg(
        *(aggregate.of_lines() for aggregate in totals)
    )
    return partial_totals.groupBy(key).agg(
        min_by(attribute, "src_order").alias(attribute),
        *(aggregate.of_parts() for aggregate in totals),
    )


def build_member_dimension(
    sales: DataFrame,
    dimension: Dimension,
    existing: DataFrame | None = None,
    counted: bool = False,
) -> DataFrame:
    """Build a dimension from ``sales``, assigning consecutive surrogate keys in order of first sale.

    Given an ``existing`` dimension, return only new members and continue its key sequence.
    If ``counted`` is true, include each member's ``line_count``.
    """
    key = dimension.natural_key
    members = get_first_seen_members(sales, dimension, [LINE_COUNT]).withColumn(
        key, col(key).cast("string")
    )
    key_offset = 0
    if existing is not None:
        members = lookup(members, existing.select(key), [key], "anti")
        key_offset = existing.count()
    numbered = with_row_number(materialize(members), ["src_order"], "ordinal")
    surrogate_key = (col("ordinal") + key_offset).alias(dimension.surrogate_key)
    return numbered.select(
        surrogate_key, key, dimension.attribute, *[LINE_COUNT.name] * counted
    )


def fact_table(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one fact row per sale with date, customer and product keys. Dimensions must include ``line_count``."""
    measures = ["quantity", "unit_price", "line_revenue"]
    lines = sales.select(
        "invoice_no",
        date_key("full_date").alias("date_key"),
        "customer_id",
        "stock_code",
        *measures,
    )
    customer_keys = customers.select(
        "customer_key", col("customer_id").cast("bigint"), LINE_COUNT.name
    )
    product_keys = products.select("product_key", "stock_code", LINE_COUNT.name)
    joined = lookup(lines, customer_keys, ["customer_id"], counts=LINE_COUNT.name)
    joined = lookup(joined, product_keys, ["stock_code"], counts=LINE_COUNT.name)
    return joined.select("invoice_no", *KEYS, *measures)


def star_join(
    fact: DataFrame, dimensions: Sequence[DataFrame], counts: Mapping[str, DataFrame]
) -> DataFrame:
    """Join the fact table to each dimension, using the dimension's first column as the join key.

    ``counts`` maps join columns to their fact row counts per key, where available. The date dimension
    is small but wide, so it is joined last, after any join that has to shuffle the fact table.
    """
    joined = fact
    for dimension in sorted(dimensions, key=lambda dim: dim.columns[0] == "date_key"):
        join_key = dimension.columns[0]
        joined = lookup(joined, dimension, [join_key], counts=counts.get(join_key))
    return joined.select(
        *fact.columns, *(name for dim in dimensions for name in dim.columns[1:])
    )
