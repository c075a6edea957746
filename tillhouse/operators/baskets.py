"""Build, sample and encode baskets. A basket is the set of items sold under one invoice number.

An item is a product's description, so stock codes that share a name are one item. Names can be
long, so itemset mining uses ``items``, a lookup table from each ``item`` to a numeric ``item_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    monotonically_increasing_id,
    sort_array,
)

from tillhouse.cluster.concurrency import run_concurrently
from tillhouse.cluster.distribution import lookup
from tillhouse.cluster.scratch import materialize_or_inline, stage
from tillhouse.operators.ordering import hash_sample, top_n
from tillhouse.operators.sales import Sales


def get_market_lines(sales: Sales, country: str | None) -> DataFrame:
    """Return ``invoice_no`` and ``product_key`` for sales to customers in ``country``, or all if ``None``."""
    lines = sales.lines.select("customer_key", "invoice_no", "product_key")
    if country is not None:
        sales = sales.with_computed_customers()
        country_customers = sales.customers.filter(col("country") == country).select(
            "customer_key"
        )
        lines = lookup(
            lines,
            country_customers,
            ["customer_key"],
            "semi",
            sales.line_counts("customer_key"),
        )
    return lines.drop("customer_key")


def get_basket_lines(sales: Sales, country: str | None) -> DataFrame:
    """Return ``invoice_no`` and ``item`` for every sale to customers in ``country``."""
    enriched_lines = sales.with_product(get_market_lines(sales, country), "description")
    return enriched_lines.selectExpr("invoice_no", "description AS item")


def filter_invoiced_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with an invoice number, since only those belong to a basket."""
    return lines.filter("invoice_no IS NOT NULL")


def count_product_lines(sales: Sales) -> DataFrame:
    """Compute and stage every product's ``description`` and ``line_count``."""
    return stage(
        sales.product_totals().select("product_key", "description", "line_count")
    )


def roll_up_item_counts(
    product_counts: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Roll up ``line_count`` from products to items, grouped by ``group_columns``."""
    grouped = product_counts.groupBy(*group_columns, col("description").alias("item"))
    return grouped.agg(F.sum("line_count").alias("line_count"))


def count_item_lines(
    sales: Sales, lines: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute each item's ``line_count`` in ``lines``, grouped by ``group_columns``."""
    product_counts = lines.groupBy(*group_columns, "product_key").agg(
        count("*").alias("line_count")
    )
    return roll_up_item_counts(
        sales.with_product(product_counts, "description", even=True), group_columns
    )


def get_top_items(sales: Sales, lines: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` items by line count, breaking ties by ascending name."""
    top_items = top_n(
        count_item_lines(sales, lines), [desc("line_count"), "item"], limit
    )
    return top_items.select("rank", "item", "line_count")


def build_baskets(sales: Sales, lines: DataFrame) -> DataFrame:
    """Build each invoice's ``basket`` of sorted item names, with its ``basket_size``.

    Lines are deduplicated by invoice and product first, so the task that aggregates an invoice
    receives each product only once, regardless of the line count.
    """
    invoice_products = (
        filter_invoiced_lines(lines).select("invoice_no", "product_key").distinct()
    )
    grouped = sales.with_product(invoice_products, "description").groupBy("invoice_no")
    return grouped.agg(
        sort_array(collect_set("description")).alias("basket")
    ).withColumn("basket_size", F.size("basket"))


def sample_invoices(invoices: DataFrame, size: int, seed: int) -> DataFrame:
    """Uniformly sample ``size`` rows, or all if there are fewer, from a table with one row per invoice.

    Rows with the lowest invoice number hashes are selected, regardless of row order and partitioning.
    """
    invoices = stage(invoices)
    return hash_sample(invoices, ["invoice_no"], size, seed, invoices.count())


def sample_lines_by_invoice(lines: DataFrame, size: int, seed: int) -> DataFrame:
    """Return all lines for a uniform sample of ``size`` invoices."""
    sampled_invoices = sample_invoices(
        filter_invoiced_lines(lines).select("invoice_no").distinct(), size, seed
    )
    return lookup(
        lines, materialize_or_inline(sampled_invoices).rows, ["invoice_no"], "semi"
    )


def sample_baskets(sales: Sales, size: int = 5000, seed: int = 42) -> DataFrame:
    """Return a deterministic uniform sample of complete baskets. Only sampled baskets are built."""
    lines, products = run_concurrently(
        sales.lines.sparkSession,
        lambda: sample_lines_by_invoice(sales.lines, size, seed),
        lambda: stage(sales.products),
    )
    return build_baskets(sales.using(products=products), lines).drop("basket_size")


def assign_item_ids(item_names: DataFrame) -> DataFrame:
    """Assign an ``item_id`` to each distinct ``item``, materializing the result to keep the ids stable."""
    distinct_items = item_names.select("item").distinct()
    return materialize_or_inline(
        distinct_items.withColumn("item_id", monotonically_increasing_id())
    ).rows


def map_products_to_item_ids(sales: Sales, items: DataFrame) -> DataFrame:
    """Map ``product_key`` to ``item_id`` for every product whose description is in ``items``."""
    product_items = sales.products.selectExpr("product_key", "description AS item")
    return lookup(product_items, items.select("item", "item_id"), ["item"]).drop("item")


def encode_baskets(
    sales: Sales,
    lines: DataFrame,
    items: DataFrame,
    key_columns: Sequence[str] = ("invoice_no",),
) -> DataFrame:
    """Group lines by ``key_columns`` into a ``basket`` of sorted, distinct ids from ``items``.

    Basket size is bounded by the number of items, and keys with no matching item are omitted.
    """
    product_item_ids = stage(map_products_to_item_ids(sales, items))
    line_counts = sales.line_counts("product_key")
    encoded_lines = lookup(
        lines.select(*key_columns, "product_key"),
        product_item_ids,
        ["product_key"],
        counts=line_counts,
    )
    return encoded_lines.groupBy(*key_columns).agg(
        sort_array(collect_set("item_id")).alias("basket")
    )


def deduplicate_baskets(
    baskets: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct ``basket`` per group, with its occurrence count as ``weight``."""
    return baskets.groupBy(*group_columns, "basket").agg(count("*").alias("weight"))


def translate_itemsets(
    df: DataFrame,
    input_column: str,
    items: DataFrame,
    target_field: str,
    output_column: str,
) -> DataFrame:
    """Add a sorted array that maps ``item_id``s to ``item``s, or vice versa. Input rows must be distinct."""
    (source_field,) = {"item", "item_id"} - {target_field}
    exploded = lookup(
        df.withColumn(source_field, explode(input_column)),
        items.select(source_field, target_field),
        [source_field],
    )
    return exploded.groupBy(*df.columns).agg(
        sort_array(collect_list(target_field)).alias(output_column)
    )
