"""Market basket queries: baskets, frequent itemsets and association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import affinity, baskets, itemsets, rule_checks, rules
from tillhouse.operators.itemsets import HOME_MARKET, MIN_SUPPORT, TOP_ITEMS
from tillhouse.operators.rules import MEASURES, MIN_CONFIDENCE, RULE_SIDES
from tillhouse.plans import mining
from tillhouse.plans.full_run import RULES_FILE
from tillhouse.queries.common import open_store, resolve_output_folder, read_sales
from tillhouse.sources import rule_json
from tillhouse.sources.archive import restore_files, log_file_warnings
from tillhouse.sources.tables import read_table


def _read_published_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_json.parse_rules(read_table(spark, data_dir, "rule_files"))


def basket_lines(
    spark: SparkSession, data_dir: str, country: str | None = HOME_MARKET
) -> DataFrame:
    """Return the invoice and item of each sales line in a market, as input for basket mining."""
    return baskets.get_basket_lines(read_sales(spark, data_dir), country)


def top_basket_items(
    spark: SparkSession,
    data_dir: str,
    country: str | None = HOME_MARKET,
    limit: int = TOP_ITEMS,
) -> DataFrame:
    """Return a market's top items by sales line count."""
    sales = read_sales(spark, data_dir)
    return baskets.get_top_items(sales, baskets.get_market_lines(sales, country), limit)


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the set of items on each invoice."""
    sales = read_sales(spark, data_dir)
    return baskets.build_baskets(sales, sales.lines)


def sample_baskets(
    spark: SparkSession, data_dir: str, size: int = 5000, seed: int = 42
) -> DataFrame:
    """Return a reproducible uniform sample of exactly ``size`` complete baskets."""
    return baskets.sample_baskets(read_sales(spark, data_dir), size, seed)


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return the itemsets that meet ``min_support`` across all baskets."""
    itemsets_df = itemsets.mine_all_itemsets(read_sales(spark, data_dir), min_support)
    return itemsets.with_support(itemsets_df).drop("baskets")


def mine_basket_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str | None = HOME_MARKET,
    item_count: int | None = TOP_ITEMS,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine and store association rules for a market's best-selling items."""
    store = open_store(spark, output_dir)
    sales = read_sales(spark, data_dir)
    mining_result = mining.mine_basket_rules(
        store, sales, country, item_count, min_support, min_confidence
    )
    return mining_result.rules.select(*RULE_SIDES, *MEASURES)


def mine_rules_all_items(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules across all countries, items and baskets, with the full set of rule metrics."""
    itemsets_df = itemsets.mine_all_itemsets(read_sales(spark, data_dir), min_support)
    return rules.compute_rule_metrics(
        rules.association_rules(itemsets_df, min_confidence)
    )


def rules_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules separately for each country in a single run."""
    itemsets_df = itemsets.itemsets_by_country(read_sales(spark, data_dir))
    rules_df = rules.association_rules(itemsets_df, by=["country"])
    return rules_df.select("country", *RULE_SIDES, "freq", *MEASURES)


def rules_from_sample(
    spark: SparkSession, data_dir: str, size: int = 5000, seed: int = 42
) -> DataFrame:
    """Estimate the home market's association rules from a uniform sample of its baskets."""
    itemsets_df = itemsets.mine_market_itemsets(
        read_sales(spark, data_dir), sample_size=size, seed=seed
    )
    return rules.association_rules(itemsets_df).select(*RULE_SIDES, *MEASURES)


def publish_top_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, limit: int = 20
) -> DataFrame:
    """Overwrite the rules JSON file with the home market's top rules by lift, then read it back."""
    itemsets_df = itemsets.mine_market_itemsets(read_sales(spark, data_dir))
    path = f"{resolve_output_folder(spark, output_dir)}/{RULES_FILE}"
    mining.publish_top_rules(rules.association_rules(itemsets_df), path, limit)
    published_rules = rule_json.parse_rules(rule_json.read_files(spark, path))
    return published_rules.selectExpr("rule_no AS rank", *RULE_SIDES, *MEASURES)


def read_stored_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse published JSON rules into typed rows. Unreadable files are logged and recorded in a table."""
    files = rule_json.read_files(
        spark, restore_files(read_table(spark, data_dir, "rule_files"))
    )
    store = open_store(spark, output_dir)
    unreadable_files = store.replace(
        rule_json.UNREADABLE_FILES, rule_json.find_unreadable_files(files)
    )
    log_file_warnings(unreadable_files, rule_json.INVALID_ARRAY_MESSAGE)
    return rule_json.parse_rules(files)


def recheck_stored_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each published rule against all baskets and flag whether it still meets the thresholds."""
    return rule_checks.revalidate_rules(
        read_sales(spark, data_dir), _read_published_rules(spark, data_dir)
    )


def recommend_from_rules(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return ranked item recommendations for each customer based on the published rules."""
    return rule_checks.recommend_items(
        read_sales(spark, data_dir), _read_published_rules(spark, data_dir), limit
    )


def validate_rules_on_later_sales(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Mine rules on older baskets and evaluate them on a holdout of the last ``days`` days."""
    return rule_checks.validate_on_later_sales(read_sales(spark, data_dir), days)


def bought_together(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the most frequently co-purchased items for every item, including low-volume items."""
    return affinity.bought_together(read_sales(spark, data_dir), limit)


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into connected components based on strong co-purchase associations."""
    return affinity.affinity_groups(read_sales(spark, data_dir))
