"""Match returns, which the load filters out, to their original sales.

This is an as-of join. Sales and returns are unioned and sorted by customer, product and time, so
each sale is directly followed by its returns. The timeline is range-partitioned rather than
partitioned by key, so the events for one customer and product can span any number of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, struct

from tillhouse.cluster.distribution import lookup
from tillhouse.cluster.scratch import stage
from tillhouse.functions.exact import to_wide_decimal
from tillhouse.operators.cleaning import is_sale
from tillhouse.operators.ordering import with_running_totals

_PURCHASE_KEY = ["customer_id", "stock_code"]
_EVENT_COLUMNS = [*_PURCHASE_KEY, "invoice_date", "src_order", "quantity", "unit_price"]
_HAS_MATCH_KEYS = (
    "customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL"
)


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each typed line with a negative quantity to its original sale and compute the credit.

    The match, ``sale_src_order``, is the latest sale for the same customer and product at or before the
    return, with ties going to the last in source order. Returns are credited at the sale's price, in
    time and then source order, up to the quantity sold; excess units are not credited. A return with no
    match, or with a null customer, stock code or date, gets a null ``sale_src_order`` and
    ``days_to_return``, and zero credit.
    """
    returns = stage(lines.filter("quantity < 0").select(*_EVENT_COLUMNS))
    matchable_returns = returns.filter(_HAS_MATCH_KEYS)
    return_keys = matchable_returns.select(*_PURCHASE_KEY).distinct()
    candidate_sales = lookup(
        lines.filter(is_sale()).select(*_EVENT_COLUMNS),
        return_keys,
        _PURCHASE_KEY,
        "semi",
    )
    timeline = _with_cumulative_counts(candidate_sales.union(matchable_returns))

    sale_struct = struct(
        "src_order", "invoice_date", "quantity", "unit_price", "units_back"
    ).alias("sale")
    sales = timeline.filter("quantity > 0").select(
        *_PURCHASE_KEY, "sales_so_far", sale_struct
    )
    matched = lookup(
        timeline.filter("quantity < 0"), sales, [*_PURCHASE_KEY, "sales_so_far"], "left"
    )
    prior_returns_sql = "units_back - returned_units - sale.units_back"
    credited_units_sql = f"least(returned_units, greatest(coalesce(sale.quantity - ({prior_returns_sql}), 0), 0))"
    return (
        matched.unionByName(
            returns.filter(f"NOT ({_HAS_MATCH_KEYS})"), allowMissingColumns=True
        )
        .withColumn("returned_units", -col("quantity").cast("bigint"))
        .withColumn("credited_units", expr(credited_units_sql).cast("bigint"))
        .selectExpr(
            "src_order",
            "returned_units",
            "sale.src_order AS sale_src_order",
            "datediff(date(invoice_date), date(sale.invoice_date)) AS days_to_return",
            "credited_units",
            "coalesce(int(credited_units) * sale.unit_price, 0) AS credited_revenue",
        )
    )


def _with_cumulative_counts(events: DataFrame) -> DataFrame:
    """Add global running counts of sales (``sales_so_far``) and returned units (``units_back``)."""
    quantity = col("quantity")
    sort_keys = [*_PURCHASE_KEY, "invoice_date", quantity < 0, "src_order"]
    increments = {
        "sales_so_far": (quantity > 0).cast("int"),
        "units_back": greatest(-to_wide_decimal(quantity), lit(0)),
    }
    return stage(
        with_running_totals(stage(events), sort_keys, increments).select(
            *_EVENT_COLUMNS, *increments
        )
    )
