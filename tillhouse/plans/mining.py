"""Data mining jobs: customer segmentation, association rules and revenue forecasting."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.cluster.concurrency import run_concurrently
from tillhouse.cluster.scratch import materialize
from tillhouse.operators import forecast, itemsets, rfm, rules, segments
from tillhouse.operators.forecast import FORECAST_DAYS
from tillhouse.operators.itemsets import HOME_MARKET, MIN_SUPPORT, TOP_ITEMS
from tillhouse.operators.rules import MIN_CONFIDENCE
from tillhouse.operators.sales import Sales
from tillhouse.operators.segments import CONVERGENCE_TOLERANCE
from tillhouse.sources import rule_json
from tillhouse.sources.store import TableStore

log = logging.getLogger(__name__)

SEGMENTS = "mining_customer_segment"
ITEMSETS = "frequent_itemsets"
RULES = "association_rules"
DAILY_REVENUE = "mining_daily_revenue"
FORECAST = "mining_revenue_forecast"
RFM_SNAPSHOTS = "rfm_snapshots"
ORDER_SKETCHES = "order_sketches"


class MinedRules(NamedTuple):
    """Stored frequent itemsets and association rules, with their row counts."""

    itemsets: DataFrame
    rules: DataFrame
    itemset_count: int
    rule_count: int


def segment_customers(
    store: TableStore,
    sales: Sales,
    cluster_count: int = 4,
    seed: int = 42,
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> DataFrame:
    """Score and cluster every customer. The individual R, F and M scores are returned but not stored."""
    clustered = segments.cluster_customers(
        rfm.compute_rfm_metrics(sales), cluster_count, seed, tolerance
    )
    score_columns = ["r_score", "f_score", "m_score"]
    scored = materialize(
        rfm.with_rfm_scores(clustered).select(
            "customer_id",
            *rfm.METRICS,
            *score_columns,
            "rfm_score",
            "cluster",
            "segment_label",
        )
    )
    store.replace(SEGMENTS, scored.drop(*score_columns))
    return scored


def mine_basket_rules(
    store: TableStore,
    sales: Sales,
    country: str | None = HOME_MARKET,
    item_count: int | None = TOP_ITEMS,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    sample_size: int | None = None,
    seed: int = 42,
) -> MinedRules:
    """Mine a market's itemsets and rules, overwrite both tables and return them with their row counts."""
    market_itemsets = itemsets.mine_market_itemsets(
        sales, country, item_count, min_support, sample_size, seed
    )
    with store.change() as txn:
        frequent_itemsets = txn.replace(
            ITEMSETS, itemsets.with_support(market_itemsets)
        )
        association_rules = txn.replace(
            RULES, rules.association_rules(frequent_itemsets, min_confidence)
        )
    counts = run_concurrently(
        store.spark, frequent_itemsets.count, association_rules.count
    )
    log.info("stored %d frequent itemsets and %d association rules", *counts)
    return MinedRules(frequent_itemsets, association_rules, *counts)


def publish_top_rules(association_rules: DataFrame, path: str, limit: int = 20) -> None:
    """Overwrite the JSON file at ``path`` with the top rules by lift."""
    rule_json.write_rules(rules.get_top_rules(association_rules, limit), path)


def run_forecast(
    store: TableStore, sales: Sales, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Overwrite the daily revenue and forecast tables, and return a summary of the model fit."""
    forecast.validate_horizon(horizon_days)
    with store.change() as txn:
        series = txn.replace(DAILY_REVENUE, forecast.build_revenue_series(sales))
        txn.replace(FORECAST, forecast.forecast_revenue(series, horizon_days))
    return forecast.summarize_forecast(series, horizon_days)
