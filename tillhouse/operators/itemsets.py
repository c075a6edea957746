"""Level-wise frequent itemset mining (Agrawal and Srikant, 1994).

MLlib's FP-Growth builds a tree of all baskets containing an item in a single task, and supports
neither groups nor weights. Here baskets are deduplicated first. Each level scans the previous level's
materialized frontier (the occurrences of its frequent itemsets) and pre-aggregates counts before the
shuffle. A hot item, basket or group therefore does not cause task skew.

Results contain the item names in ascending order in ``itemsets``, the number of baskets containing
them in ``freq``, and the group's total basket count in ``baskets``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    element_at,
    explode,
    expr,
    monotonically_increasing_id,
)

from tillhouse.cluster.concurrency import run_concurrently
from tillhouse.cluster.distribution import even_lookup, lookup, with_group_values
from tillhouse.cluster.scratch import (
    MaterializedResult,
    materialize,
    materialize_or_inline,
    stage,
)
from tillhouse.functions.exact import ratio, ratio_at_least
from tillhouse.operators.baskets import (
    count_product_lines,
    sample_invoices,
    encode_baskets,
    filter_invoiced_lines,
    count_item_lines,
    sample_lines_by_invoice,
    roll_up_item_counts,
    get_market_lines,
    deduplicate_baskets,
    assign_item_ids,
    get_top_items,
    translate_itemsets,
)
from tillhouse.operators.sales import Sales

# By default, mine itemsets with at least 2% support among the home market's 50 most frequent items.
MIN_SUPPORT = 0.02
HOME_MARKET = "United Kingdom"
TOP_ITEMS = 50


def _is_frequent(count_col: str, min_support: float, min_count: int) -> Column:
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must be above 0 and at most 1, got {min_support}"
        )
    return (col(count_col) >= min_count) & ratio_at_least(
        count_col, "baskets", min_support
    )


def select_candidate_items(
    line_counts: DataFrame,
    totals: DataFrame,
    min_support: float,
    min_count: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Assign ids to items that could be frequent, using line count as an upper bound on basket count."""
    counts = with_group_values(line_counts, totals, by)
    return assign_item_ids(
        counts.filter(_is_frequent("line_count", min_support, min_count))
    )


def mine_itemsets(
    baskets: DataFrame,
    items: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_count: int = 1,
    by: Sequence[str] = (),
    totals: DataFrame | None = None,
) -> DataFrame:
    """Mine itemsets of any size that meet ``min_support`` and ``min_count`` within each ``by`` group.

    ``baskets`` contains ids from ``items``. Support is relative to the number of these baskets, unless
    ``totals`` provides each group's ``baskets`` count, including baskets with none of the items.
    """
    is_frequent = _is_frequent("freq", min_support, min_count)
    weighted_baskets = materialize(deduplicate_baskets(baskets, by))
    if totals is None:
        totals = weighted_baskets.groupBy(*by).agg(F.sum("weight").alias("baskets"))
    frontier = weighted_baskets.withColumnRenamed("basket", "rest")
    key_cols = [*by, "id"]
    singletons = with_group_values(
        _count_candidates(frontier, key_cols), totals, by
    ).withColumn("ids", array("id"))
    levels = [_assign_itemset_ids(singletons.filter(is_frequent))]
    # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
    while levels[-1].size > len(levels):
        itemsets = levels[-1].rows
        # Extend each frequent itemset matched in a basket with each of the basket's subsequent items.
        matches = lookup(
            _steps(_prune_frontier(frontier, itemsets)),
            itemsets.select(*key_cols, "set_no", "freq"),
            key_cols,
            counts="freq",
        )
        suffixes = matches.selectExpr(
            "weight", "set_no AS parent", "slice(rest, place + 2, size(rest)) AS rest"
        )
        frontier = materialize(suffixes.filter("size(rest) > 0"))
        key_cols = ["parent", "id"]
        parents = itemsets.selectExpr("set_no AS parent", *by, "baskets", "ids")
        extensions = even_lookup(
            _count_candidates(frontier, key_cols), parents, ["parent"]
        ).filter(is_frequent)
        levels.append(
            _assign_itemset_ids(extensions.withColumn("ids", expr("ids || array(id)")))
        )
    matches = reduce(
        DataFrame.union,
        (itemsets.select(*by, "ids", "freq", "baskets") for itemsets, _ in levels),
    )
    named_itemsets = translate_itemsets(matches, "ids", items, "item", "itemsets")
    return materialize_or_inline(
        named_itemsets.select(*by, "itemsets", "freq", "baskets")
    ).rows


def _steps(frontier: DataFrame) -> DataFrame:
    return frontier.selectExpr("*", "posexplode(rest) AS (place, id)")


def _prune_frontier(frontier: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Remove frontier items that are in no frequent itemset and so cannot be in a larger one.

    The number of frequent items per group is bounded by its mean basket size divided by the support.
    """
    if itemsets.isLocal():
        item_ids = {
            item_id for (ids,) in itemsets.select("ids").collect() for item_id in ids
        }
    else:
        item_ids = {
            item_id
            for (item_id,) in itemsets.selectExpr("explode(ids)").distinct().collect()
        }
    ids_sql = ", ".join(f"{item_id}L" for item_id in item_ids)
    return frontier.withColumn("rest", expr(f"filter(rest, id -> id IN ({ids_sql}))"))


def _count_candidates(frontier: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return _steps(frontier).groupBy(*key_cols).agg(F.sum("weight").alias("freq"))


def _assign_itemset_ids(itemsets: DataFrame) -> MaterializedResult:
    return materialize_or_inline(
        itemsets.withColumn("set_no", monotonically_increasing_id())
    )


def count_baskets(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the distinct invoices in each ``by`` group as ``baskets``."""
    return materialize_or_inline(
        lines.groupBy(*by).agg(count_distinct("invoice_no").alias("baskets"))
    ).rows


def mine_all_itemsets(sales: Sales, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Mine frequent itemsets across all items and baskets."""
    lines = filter_invoiced_lines(sales.lines)
    products, totals = run_concurrently(
        lines.sparkSession,
        lambda: count_product_lines(sales),
        lambda: count_baskets(lines),
    )
    items = select_candidate_items(roll_up_item_counts(products), totals, min_support)
    baskets = encode_baskets(sales.using(products=products), lines, items)
    return mine_itemsets(baskets, items, min_support, totals=totals)


def _mine_itemsets_from_lines(
    sales: Sales,
    lines: DataFrame,
    min_support: float,
    min_count: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Mine frequent itemsets across all items and baskets in ``lines``."""
    lines = filter_invoiced_lines(lines)
    line_counts, totals = run_concurrently(
        lines.sparkSession,
        lambda: materialize(count_item_lines(sales, lines, by)),
        lambda: count_baskets(lines, by),
    )
    items = select_candidate_items(line_counts, totals, min_support, min_count, by)
    baskets = encode_baskets(sales, lines, items, [*by, "invoice_no"])
    return mine_itemsets(baskets, items, min_support, min_count, by, totals)


def itemsets_by_country(
    sales: Sales, min_support: float = MIN_SUPPORT, min_count: int = 10
) -> DataFrame:
    """Mine frequent itemsets per country. ``min_count`` filters out spurious itemsets in small markets."""
    sales = sales.with_computed_members()
    invoiced_lines = filter_invoiced_lines(sales.lines).select(
        "customer_key", "invoice_no", "product_key"
    )
    lines = stage(sales.with_customer(invoiced_lines, "country").drop("customer_key"))
    return _mine_itemsets_from_lines(sales, lines, min_support, min_count, ["country"])


def mine_market_itemsets(
    sales: Sales,
    country: str | None = HOME_MARKET,
    item_count: int | None = TOP_ITEMS,
    min_support: float = MIN_SUPPORT,
    sample_size: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Mine frequent itemsets among one country's ``item_count`` most frequent items.

    Invoices with none of those items do not count as baskets. Pass ``None`` for ``country`` or
    ``item_count`` to disable that filter. ``sample_size`` limits mining to a uniform sample of baskets.
    """
    sales = sales.with_computed_members()
    lines = stage(get_market_lines(sales, country))
    if item_count is None:
        if sample_size is not None:
            lines = sample_lines_by_invoice(lines, sample_size, seed)
        return _mine_itemsets_from_lines(sales, lines, min_support)
    items = assign_item_ids(get_top_items(sales, lines, item_count))
    baskets = encode_baskets(sales, filter_invoiced_lines(lines), items)
    if sample_size is not None:
        baskets = sample_invoices(baskets, sample_size, seed)
    return mine_itemsets(baskets, items, min_support)


def with_support(itemsets: DataFrame) -> DataFrame:
    """Add ``support``, the fraction of baskets that contain the itemset."""
    return itemsets.withColumn("support", ratio("freq", "baskets"))


def match_baskets_to_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Join each ``basket`` to the ``itemsets`` rows whose non-empty ``ids`` are a subset of it.

    One item of each itemset is the join key, so it is only checked against baskets with that item.
    """
    exploded_baskets = baskets.withColumn("anchor", explode("basket"))
    keyed_itemsets = itemsets.withColumn("anchor", element_at("ids", -1))
    # The last id is the join key, so checking the first is enough for itemsets of up to two items.
    is_subset = "array_contains(basket, ids[0]) AND (size(ids) < 3 OR array_except(ids, basket) = array())"
    return (
        lookup(exploded_baskets, keyed_itemsets, ["anchor"])
        .filter(is_subset)
        .drop("anchor")
    )
