"""Evaluate existing association rules on other baskets and generate recommendations from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    col,
    concat,
    datediff,
    desc,
    explode,
    expr,
    posexplode,
    sort_array,
)

from tillhouse.cluster.concurrency import run_concurrently
from tillhouse.cluster.distribution import (
    lookup,
    get_shuffle_partitions,
    with_group_values,
)
from tillhouse.cluster.scratch import materialize, materialize_or_inline, stage
from tillhouse.functions.exact import ratio_at_least
from tillhouse.operators.baskets import (
    count_product_lines,
    encode_baskets,
    filter_invoiced_lines,
    roll_up_item_counts,
    deduplicate_baskets,
    assign_item_ids,
    translate_itemsets,
)
from tillhouse.operators.itemsets import (
    MIN_SUPPORT,
    count_baskets,
    match_baskets_to_itemsets,
    mine_itemsets,
    select_candidate_items,
)
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.rfm import get_latest_date
from tillhouse.operators.rules import (
    MEASURES,
    MIN_CONFIDENCE,
    RULE_SIDES,
    association_rules,
    with_measures,
)
from tillhouse.operators.sales import Sales


def _normalize_itemset(side: str) -> Column:
    return sort_array(array_distinct(array_compact(side))).alias(side)


def _index_rule_items(rules: DataFrame) -> DataFrame:
    return assign_item_ids(rules.select(explode(concat(*RULE_SIDES)).alias("item")))


def evaluate_rules(
    rules: DataFrame, baskets: DataFrame, items: DataFrame, basket_count: DataFrame
) -> DataFrame:
    """Compute counts and measures for distinct rules on ``baskets`` encoded with ids from ``items``.

    ``items`` must include every item in the rules. ``basket_count`` holds the total number of
    baskets in its ``baskets`` column.
    """
    parts = array(sort_array(array_union(*RULE_SIDES)), *RULE_SIDES)
    rule_parts = rules.select("*", posexplode(parts).alias("part", "names"))
    itemsets = materialize_or_inline(
        translate_itemsets(
            rule_parts.select("names").distinct(), "names", items, "item_id", "ids"
        )
    ).rows
    itemset_counts = (
        match_baskets_to_itemsets(deduplicate_baskets(baskets), itemsets.select("ids"))
        .groupBy("ids")
        .agg(F.sum("weight").alias("holders"))
    )
    rule_counts = (
        lookup(
            rule_parts,
            itemsets.join(itemset_counts, "ids").drop("ids"),
            ["names"],
            "left",
        )
        .groupBy(*rules.columns)
        .agg(
            *(
                expr(
                    f"coalesce(max(holders) FILTER (WHERE part = {part}), 0) AS {name}"
                )
                for part, name in enumerate(
                    ["freq", "antecedent_freq", "consequent_freq"]
                )
            )
        )
    )
    return with_measures(with_group_values(rule_counts, basket_count))


def revalidate_rules(
    sales: Sales,
    published_rules: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Evaluate distinct published rules on all baskets; ``holds`` flags those that meet the thresholds."""
    lines = filter_invoiced_lines(sales.lines)
    valid_rules = published_rules.select(*map(_normalize_itemset, RULE_SIDES)).filter(
        "size(antecedents) > 0 AND size(consequents) > 0"
    )
    rules, products, basket_count = run_concurrently(
        lines.sparkSession,
        lambda: materialize_or_inline(valid_rules.distinct()).rows,
        lambda: stage(sales.products),
        lambda: count_baskets(lines),
    )
    items = _index_rule_items(rules)
    baskets = encode_baskets(sales.using(products=products), lines, items)
    meets_thresholds = (
        (col("freq") > 0)
        & ratio_at_least("freq", "baskets", min_support)
        & ratio_at_least("freq", "antecedent_freq", min_confidence)
    )
    evaluated = evaluate_rules(rules, baskets, items, basket_count)
    return evaluated.select(
        *RULE_SIDES, "freq", *MEASURES, meets_thresholds.alias("holds")
    )


def validate_on_later_sales(
    sales: Sales,
    days: int = 90,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules on older baskets and evaluate them on a holdout of later baskets.

    Training baskets are those whose first line is at least ``days`` before the latest sale.
    """
    invoice_dates = sales.lines.groupBy("invoice_no").agg(
        F.min("full_date").alias("first_date"), F.max("full_date").alias("last_date")
    )
    invoice_dates, products = run_concurrently(
        invoice_dates.sparkSession,
        lambda: stage(invoice_dates),
        lambda: count_product_lines(sales),
    )
    is_train = (
        datediff(get_latest_date(invoice_dates, "last_date"), "first_date") >= days
    )
    invoice_splits = filter_invoiced_lines(invoice_dates).select(
        "invoice_no", is_train.alias("older")
    )
    split_counts = materialize(
        invoice_splits.selectExpr(
            "count_if(older) AS older", "count_if(NOT older) AS later"
        )
    )
    train_count, holdout_count = (
        split_counts.selectExpr(f"{split} AS baskets") for split in split_counts.columns
    )

    items = select_candidate_items(
        roll_up_item_counts(products), train_count, min_support
    )
    encoded = encode_baskets(
        sales.using(products=products), filter_invoiced_lines(sales.lines), items
    )
    baskets = materialize(encoded.join(invoice_splits, "invoice_no").drop("invoice_no"))
    itemsets = mine_itemsets(
        baskets.filter("older"), items, min_support, totals=train_count
    )
    rules = association_rules(itemsets, min_confidence).selectExpr(
        *RULE_SIDES, "support AS mined_support", "confidence AS mined_confidence"
    )
    return evaluate_rules(
        materialize_or_inline(rules).rows,
        baskets.filter("NOT older"),
        items,
        holdout_count,
    ).selectExpr(
        *RULE_SIDES,
        "mined_support AS support",
        "mined_confidence AS confidence",
        "support AS later_support",
        "confidence AS later_confidence",
    )


def recommend_items(
    sales: Sales, published_rules: DataFrame, limit: int = 3
) -> DataFrame:
    """Recommend the top unpurchased items for each customer, ranked by rule confidence.

    A rule applies when the customer has bought all of its antecedents.
    """
    rules = published_rules.select(
        *map(_normalize_itemset, RULE_SIDES), "confidence"
    ).filter(
        "size(antecedents) > 0 AND size(consequents) > 0 AND confidence IS NOT NULL"
    )
    rules, products = run_concurrently(
        rules.sparkSession, lambda: stage(rules), lambda: stage(sales.products)
    )
    items = _index_rule_items(rules)
    item_rules = (
        lookup(rules.withColumn("item", explode("consequents")), items, ["item"])
        .groupBy("antecedents", col("item_id").alias("offered"))
        .agg(F.max("confidence").alias("confidence"))
    )
    encoded_rules = translate_itemsets(
        item_rules, "antecedents", items, "item_id", "ids"
    ).drop("antecedents")
    purchases = encode_baskets(
        sales.using(products=products), sales.lines, items, ["customer_key"]
    )
    # Set the partition count explicitly: AQE coalescing cannot anticipate the downstream fan-out.
    purchases = purchases.repartition(
        get_shuffle_partitions(purchases.sparkSession), "customer_key"
    )
    candidates = (
        match_baskets_to_itemsets(purchases, encoded_rules)
        .filter("NOT array_contains(basket, offered)")
        .groupBy("customer_key", col("offered").alias("item_id"))
        .agg(F.max("confidence").alias("confidence"))
    )
    top_items = top_n_per_group(
        lookup(candidates, items, ["item_id"]),
        ["customer_key"],
        [desc("confidence"), "item"],
        limit,
    )
    recommendations = sales.with_customer(top_items, "customer_id", even=True)
    return recommendations.select("customer_id", "rank", "item", "confidence")
