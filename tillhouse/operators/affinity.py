"""Item affinity analysis based on co-occurrence across the full catalogue and all baskets."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least

from tillhouse.cluster.concurrency import run_concurrently
from tillhouse.cluster.distribution import lookup
from tillhouse.cluster.grouping import aggregate_high_cardinality
from tillhouse.cluster.scratch import materialize, stage
from tillhouse.functions.exact import (
    ratio,
    ratio_above,
    ratio_at_least,
    to_wide_decimal,
)
from tillhouse.operators.baskets import (
    count_product_lines,
    filter_invoiced_lines,
    map_products_to_item_ids,
    roll_up_item_counts,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import TILE_SIZE, count_cooccurrences
from tillhouse.operators.large_baskets import ConnectivitySelector, TopKSelector
from tillhouse.operators.ordering import top_n_per_group, with_row_number
from tillhouse.operators.sales import Sales


class _ItemCatalogue(NamedTuple):
    #: item_id and item, with ids assigned in name order.
    names: DataFrame
    #: item_id and holders, the number of baskets containing the item.
    counts: DataFrame
    #: Distinct (invoice_no, item_id) pairs.
    contents: DataFrame
    baskets: int


def _build_item_catalogue(sales: Sales, min_shared: int) -> _ItemCatalogue:
    """Encode baskets as item ids, pruning items with too few lines to appear in ``min_shared`` baskets."""
    lines = filter_invoiced_lines(sales.lines).select("invoice_no", "product_key")

    def encode_items() -> tuple[DataFrame, DataFrame]:
        products = count_product_lines(sales)
        eligible_items = (
            roll_up_item_counts(products)
            .filter(col("line_count") >= min_shared)
            .select("item")
        )
        item_names = stage(
            with_row_number(materialize(eligible_items), ["item"], "item_id")
        )
        sales_with_counts = sales.using(products=products)
        encoded_lines = lookup(
            lines,
            map_products_to_item_ids(sales_with_counts, item_names),
            ["product_key"],
            counts=sales_with_counts.line_counts("product_key"),
        )
        basket_items = aggregate_high_cardinality(
            encoded_lines, ["invoice_no", "item_id"], count("*").alias("lines")
        )
        return item_names, stage(basket_items.drop("lines"))

    (item_names, basket_items), n_baskets = run_concurrently(
        lines.sparkSession,
        encode_items,
        lambda: aggregate_high_cardinality(lines, ["invoice_no"], count("*")).count(),
    )
    item_counts = stage(
        basket_items.groupBy("item_id").agg(count("*").alias("holders"))
    )
    return _ItemCatalogue(item_names, item_counts, basket_items, n_baskets)


def bought_together(
    sales: Sales, limit: int = 5, min_shared: int = 2, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each item's top ``limit`` co-purchased items by shared basket count, breaking ties by name."""
    item_names, item_counts, basket_items, n_baskets = _build_item_catalogue(
        sales, min_shared
    )
    pairs = count_cooccurrences(
        basket_items, item_counts, min_shared, TopKSelector(limit), tile_size
    )
    directed_pairs = pairs.selectExpr(
        "stack(2, low, high, high, low) AS (item_id, companion_id)", "freq"
    )
    top_pairs = top_n_per_group(
        directed_pairs, ["item_id"], [desc("freq"), "companion_id"], limit
    )

    items = stage(
        item_names.join(item_counts, "item_id").select("item_id", "item", "holders")
    )
    companions = items.toDF("companion_id", "companion", "companion_holders")
    return lookup(
        top_pairs.join(items, "item_id"),
        companions,
        ["companion_id"],
        counts=item_counts,
    ).select(
        "item",
        "rank",
        "companion",
        "freq",
        ratio("freq", "holders").alias("confidence"),
        ratio(
            to_wide_decimal("freq") * n_baskets,
            to_wide_decimal("holders") * to_wide_decimal("companion_holders"),
        ).alias("lift"),
    )


def affinity_groups(
    sales: Sales,
    min_shared: int = 5,
    min_confidence: float = 0.3,
    lift_above: float = 5,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Group items into connected components, each labelled with its smallest item name and its size.

    Two items have an edge if they share at least ``min_shared`` baskets, the confidence from the rarer
    item to the other is at least ``min_confidence``, and their lift exceeds ``lift_above``.
    """
    item_names, item_counts, basket_items, n_baskets = _build_item_catalogue(
        sales, min_shared
    )
    pairs = count_cooccurrences(
        basket_items,
        item_counts,
        min_shared,
        ConnectivitySelector(n_baskets, min_confidence, lift_above),
        tile_size,
    )
    for endpoint in ("low", "high"):
        pairs = lookup(
            pairs,
            item_counts.toDF(endpoint, f"{endpoint}_holders"),
            [endpoint],
            counts=item_counts,
        )
    edges = pairs.filter(
        ratio_at_least("freq", least("low_holders", "high_holders"), min_confidence)
        & ratio_above(
            to_wide_decimal("freq") * n_baskets,
            to_wide_decimal("low_holders") * to_wide_decimal("high_holders"),
            lift_above,
        )
    )
    members = (
        connected_components(edges)
        .withColumnRenamed("node", "item_id")
        .join(item_names, "item_id")
    )
    groups = members.groupBy("component").agg(
        F.min("item").alias("group_item"), count("*").alias("group_size")
    )
    return lookup(members, groups, ["component"]).select(
        "item", "group_item", "group_size"
    )
