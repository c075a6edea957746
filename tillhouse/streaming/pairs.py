"""Incrementally track frequent pairs of stock codes from invoices that may span micro-batches.

A pair can only be frequent if both of its codes are (the Apriori property), so pairs are counted for
frequent codes only. The number of frequent codes is bounded by the mean basket size divided by the
minimum support, regardless of the size of any single basket. Each batch adds the pairs it completes.
When a code becomes frequent, it is treated as a new item in its historical baskets, which backfills
its pair counts in the same step.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    lit,
    sort_array,
    struct,
)

from tillhouse.cluster.concurrency import run_concurrently
from tillhouse.cluster.distribution import lookup, with_group_values
from tillhouse.cluster.scratch import materialize_or_inline, stage
from tillhouse.functions.exact import ratio, ratio_at_least, to_wide_decimal
from tillhouse.operators.cleaning import filter_valid_sales
from tillhouse.operators.itemsets import MIN_SUPPORT
from tillhouse.sources.store import Transaction, TableStore
from tillhouse.streaming.sink import StreamJob
from tillhouse.streaming.tables import GrowingTable, AdditiveTable

PRODUCT_PAIRS = "product_pairs"
BASKET_CONTENTS = GrowingTable("basket_contents", looked_up_by="invoice_no")
BASKET_COUNT = "basket_count"
CODE_COUNTS = AdditiveTable("code_counts", ["stock_code"])
FREQUENT_CODES = "frequent_codes"
PAIR_COUNTS = "pair_counts"

_STATE_SCHEMAS = {
    BASKET_CONTENTS.name: "invoice_no string, stock_code string",
    BASKET_COUNT: "baskets bigint",
    FREQUENT_CODES: "stock_code string, holders bigint, baskets bigint",
    PAIR_COUNTS: "code_a string, code_b string, freq bigint",
}


def track_pairs(
    lines: DataFrame, store: TableStore, min_support: float = MIN_SUPPORT
) -> StreamJob:
    """Build a streaming job that maintains the code pairs meeting ``min_support`` in ``PRODUCT_PAIRS``."""
    if BASKET_CONTENTS.name not in store:
        with store.change() as change:
            for name, schema in _STATE_SCHEMAS.items():
                change.clear(name, schema)
    basket_items = filter_valid_sales(lines).select("invoice_no", "stock_code").dropna()
    return StreamJob(
        basket_items, store, partial(_process_batch, min_support), "append"
    )


def _process_batch(min_support: float, change: Transaction, batch: DataFrame) -> None:
    batch_items = stage(batch.distinct(), change.spark)
    invoices = batch_items.select("invoice_no").distinct()
    existing_items = stage(BASKET_CONTENTS.read(change, among=invoices))
    new_items = batch_items.join(existing_items, batch_items.columns, "anti")
    new_items, *_ = run_concurrently(
        change.spark,
        partial(BASKET_CONTENTS.append, change, new_items),
        partial(
            CODE_COUNTS.add, change, new_items.selectExpr("stock_code", "1 AS holders")
        ),
        partial(_update_basket_count, change, invoices, existing_items),
    )
    code_counts = with_group_values(CODE_COUNTS.read(change), change.read(BASKET_COUNT))
    change.replace(
        FREQUENT_CODES,
        code_counts.filter(ratio_at_least("holders", "baskets", min_support)),
    )
    _update_pair_metrics(
        change,
        _generate_new_pairs(_get_changed_baskets(change, new_items, existing_items)),
        min_support,
    )


def _update_basket_count(
    change: Transaction, invoices: DataFrame, continued: DataFrame
) -> None:
    partial_counts = (
        change.read(BASKET_COUNT)
        .union(invoices.agg(count("*")))
        .union(continued.agg(-count_distinct("invoice_no")))
    )
    change.replace(BASKET_COUNT, partial_counts.agg(F.sum("baskets").alias("baskets")))


def _get_changed_baskets(
    change: Transaction, new_items: DataFrame, continued: DataFrame
) -> DataFrame:
    """Return the frequent codes in baskets with new pairs, flagging newly added or newly frequent ones as ``fresh``."""
    previous_codes = change.before.read(FREQUENT_CODES).selectExpr(
        "stock_code", "true AS counted"
    )
    joined_codes = change.read(FREQUENT_CODES).join(
        previous_codes, "stock_code", "left"
    )
    frequent_codes = materialize_or_inline(
        joined_codes.selectExpr("stock_code", "counted IS NULL AS fresh")
    ).rows
    existing_items = lookup(continued, frequent_codes, ["stock_code"])
    if not frequent_codes.filter("fresh").isEmpty():
        history = lookup(
            BASKET_CONTENTS.read(change.before), frequent_codes, ["stock_code"]
        )
        backfill_invoices = history.filter("fresh").select("invoice_no").distinct()
        existing_items = existing_items.union(
            lookup(history, backfill_invoices, ["invoice_no"], "semi")
        ).distinct()
    return existing_items.union(
        lookup(new_items, frequent_codes, ["stock_code"]).withColumn("fresh", lit(True))
    )


def _generate_new_pairs(basket_items: DataFrame) -> DataFrame:
    """Return one row per basket and code pair where at least one code is flagged ``fresh``."""
    sorted_codes = sort_array(collect_list(struct("stock_code", "fresh"))).alias(
        "codes"
    )
    return (
        basket_items.groupBy("invoice_no")
        .agg(sorted_codes)
        .selectExpr("codes", "posexplode(codes) AS (place, a)")
        .selectExpr("a", "explode(slice(codes, place + 2, size(codes))) AS b")
        .filter("a.fresh OR b.fresh")
        .selectExpr("a.stock_code AS code_a", "b.stock_code AS code_b", "1L AS freq")
    )


def _update_pair_metrics(
    change: Transaction, new_pairs: DataFrame, min_support: float
) -> None:
    frequent_codes = change.read(FREQUENT_CODES)
    partial_counts = new_pairs.union(
        change.read(PAIR_COUNTS).select(*new_pairs.columns)
    )
    counts = partial_counts.groupBy("code_a", "code_b").agg(F.sum("freq").alias("freq"))
    # These joins also drop the pairs of codes that are no longer frequent.
    counts = lookup(
        counts, frequent_codes.toDF("code_a", "holders_a", "baskets"), ["code_a"]
    )
    counts = lookup(
        counts, frequent_codes.drop("baskets").toDF("code_b", "holders_b"), ["code_b"]
    )
    frequent_pairs = change.replace(PAIR_COUNTS, counts).filter(
        ratio_at_least("freq", "baskets", min_support)
    )
    lift = ratio(
        to_wide_decimal("freq") * to_wide_decimal("baskets"),
        to_wide_decimal("holders_a") * to_wide_decimal("holders_b"),
    )
    metrics = [ratio("freq", "baskets").alias("support"), lift.alias("lift")]
    change.replace(PRODUCT_PAIRS, frequent_pairs.select(*new_pairs.columns, *metrics))
