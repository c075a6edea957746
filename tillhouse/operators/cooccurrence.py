"""Exact item co-occurrence counts, without shuffling every pair in every basket.

Each item emits one array of partners (co-occurring items) per basket. For an infrequent item, the
arrays are merged into a sorted list and only repeated partners are kept, which prunes most pairs.
For a frequent item, that list would be too large. Frequent items sort last in a basket, so their
only partners are other frequent items, and those few pairs are pre-aggregated before the shuffle.

This is still quadratic in the catalogue size for an invoice that contains most of the catalogue,
so such baskets are handled by ``large_baskets``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
)

from tillhouse.cluster.distribution import lookup
from tillhouse.cluster.grouping import (
    aggregate_high_cardinality,
    estimate_partition_count,
)
from tillhouse.cluster.scratch import materialize_or_inline, stage
from tillhouse.operators.large_baskets import PairSelector, add_large_basket_pairs

#: Maximum size of a small basket, and therefore of a partner array. Its square bounds a merged list.
TILE_SIZE = 1000
# An item's key packs its id into the low bits and its negated count threshold into the high byte.
_ID_BITS = 56
_MAX_COUNT_THRESHOLD = 127
# Approximate number of partner array elements that take the same space as one row.
_PARTNERS_PER_ROW = 8


def count_cooccurrences(
    basket_items: DataFrame,
    item_counts: DataFrame,
    min_count: int,
    selector: PairSelector,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return item id pairs ``low`` < ``high`` whose shared basket count ``freq`` is at least ``min_count``.

    ``basket_items`` must be unique on ``invoice_no`` and ``item_id``, with item ids from 0 to 2^56.
    ``item_counts`` holds the basket count per item. Both should already be materialized. Every ``freq``
    is exact. Pairs that occur only in baskets of more than ``tile_size`` items are included only if
    ``selector`` requires them.
    """
    basket_sizes = stage(
        aggregate_high_cardinality(
            basket_items, ["invoice_no"], count("*").alias("count")
        )
    )
    is_large = col("count") > tile_size
    large_baskets, large_count = materialize_or_inline(
        basket_sizes.filter(is_large).withColumn(
            "basket", monotonically_increasing_id()
        )
    )
    num_partitions = _estimate_pair_partitions(basket_sizes.filter(~is_large))
    # Minimum occurrences of a partner in an item's list; set to 1 where the list could grow too large.
    thresholds = item_counts.filter(col("holders") > tile_size).selectExpr(
        "item_id", "1 AS needed"
    )
    if not large_count:
        return _count_small_basket_pairs(
            basket_items, thresholds, item_counts, min_count, num_partitions
        ).filter(col("freq") >= min_count)

    large_sizes = large_baskets.drop("basket")
    large_by_item = lookup(
        basket_items, large_baskets.drop("count"), ["invoice_no"], counts=large_sizes
    ).groupBy("item_id")
    items = stage(
        large_by_item.agg(sort_array(collect_list("basket")).alias("large")).join(
            item_counts, "item_id"
        )
    )
    # Lower each item's small-basket threshold, since its large baskets could contribute the remainder.
    thresholds = thresholds.union(
        items.selectExpr("item_id", f"{min_count} - size(large)")
    )
    thresholds = thresholds.groupBy("item_id").agg(F.min("needed").alias("needed"))
    small_basket_items = lookup(
        basket_items,
        large_baskets.select("invoice_no"),
        ["invoice_no"],
        "anti",
        large_sizes,
    )
    pairs = _count_small_basket_pairs(
        small_basket_items, thresholds, item_counts, min_count, num_partitions
    )
    for column in ("low", "high"):
        pairs = lookup(
            pairs,
            items.selectExpr(f"item_id AS {column}", f"true AS {column}_in"),
            [column],
            "left",
            item_counts,
        )
    pairs = stage(
        pairs.selectExpr(
            "low", "high", "freq", "coalesce(low_in AND high_in, false) AS may_grow"
        )
    )
    updated_pairs = add_large_basket_pairs(
        items, pairs.filter("may_grow").drop("may_grow"), min_count, selector
    )
    return updated_pairs.union(pairs.filter("NOT may_grow").drop("may_grow")).filter(
        col("freq") >= min_count
    )


def _estimate_pair_partitions(basket_sizes: DataFrame) -> int:
    """Estimate the partition count needed for the baskets' items and their partner arrays."""
    ((row_count,),) = basket_sizes.selectExpr(
        f"sum(count + count * (count - 1) / 2 / {_PARTNERS_PER_ROW})"
    ).collect()
    return estimate_partition_count(basket_sizes.sparkSession, row_count or 0)


def _count_small_basket_pairs(
    basket_items: DataFrame,
    thresholds: DataFrame,
    item_counts: DataFrame,
    min_count: int,
    num_partitions: int,
) -> DataFrame:
    """Count the pairs that meet their first item's threshold, which defaults to ``min_count``."""
    threshold_sql = f"bigint(least(greatest(coalesce(needed, {min_count}), 1), {_MAX_COUNT_THRESHOLD}))"
    keyed_items = lookup(
        basket_items, thresholds, ["item_id"], "left", item_counts
    ).selectExpr(
        "invoice_no", f"shiftleft(-{threshold_sql}, {_ID_BITS}) + item_id AS key"
    )
    partner_arrays = _build_partner_arrays(keyed_items, num_partitions).withColumn(
        "needed", expr(f"int(-shiftright(key, {_ID_BITS}))")
    )
    # Pre-aggregate pair counts within each partition before the shuffle.
    partial_counts = (
        partner_arrays.filter("needed = 1")
        .selectExpr("portion", "key", "explode(partners) AS partner")
        .groupBy("portion", "key", "partner")
        .agg(count("*").alias("freq"))
        .repartition(num_partitions, "key", "partner")
    )
    merged_partners = (
        partner_arrays.filter("needed > 1")
        .repartition(num_partitions, "key")
        .groupBy("key", "needed")
        .agg(sort_array(flatten(collect_list("partners"))).alias("partners"))
    )
    # The filter drops the last needed - 1 elements of each run of equal partners.
    repeated_pairs = (
        merged_partners.selectExpr("*", "posexplode(partners) AS (place, partner)")
        .filter("get(partners, place + needed - 1) = partner")
        .selectExpr(
            "key",
            "partner",
            "if(get(partners, place - 1) = partner, 1, needed) AS freq",
        )
    )
    # A pair has a single first item, so it appears in only one partition of one side of the union.
    pairs = DataFrame.union(
        *(
            df.groupBy("key", "partner").agg(F.sum("freq").alias("freq"))
            for df in (partial_counts, repeated_pairs)
        )
    )
    ids_sql = f"key & {2**_ID_BITS - 1}, partner & {2**_ID_BITS - 1}"
    return pairs.selectExpr(
        f"least({ids_sql}) AS low", f"greatest({ids_sql}) AS high", "freq"
    )


def _build_partner_arrays(keyed_items: DataFrame, num_partitions: int) -> DataFrame:
    """Return each ``key`` in a basket with a ``partners`` array of the greater keys in that basket.

    Baskets are hashed into ``num_partitions`` partitions, and ``portion`` holds the partition id.
    """
    # Fix the partition count because adaptive coalescing cannot account for the downstream explode.
    baskets = (
        keyed_items.withColumn(
            "portion", pmod(F.hash("invoice_no"), lit(num_partitions))
        )
        .repartitionById(num_partitions, "portion")
        .groupBy("portion", "invoice_no")
        .agg(sort_array(collect_list("key")).alias("keys"))
    )
    exploded = baskets.selectExpr("portion", "keys", "posexplode(keys) AS (place, key)")
    return exploded.selectExpr(
        "portion", "key", "slice(keys, place + 2, size(keys)) AS partners"
    )
