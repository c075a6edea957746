"""Check that operators return the same results from the stored star schema and the cleaned lines."""

import re

import pytest

from tests.support import assert_same_rows, collect_tuples
from tillhouse.cluster.concurrency import run_concurrently
from tillhouse.operators import (
    affinity,
    baskets,
    forecast,
    itemsets,
    reports,
    rfm,
    rule_checks,
    sketches,
)
from tillhouse.plans import warehouse
from tillhouse.queries.common import read_clean_lines, read_sales
from tillhouse.sources.store import TableStore

OPERATORS = [
    reports.load_stats,
    reports.warehouse_summary,
    reports.revenue_by_country,
    reports.product_revenue_ranking,
    reports.top_products_by_country_month,
    forecast.forecast_by_country,
    forecast.product_revenue_trends,
    forecast.unusual_days,
    rfm.score_migration,
    rfm.monthly_snapshots,
    baskets.sample_baskets,
    itemsets.itemsets_by_country,
    rule_checks.validate_on_later_sales,
    affinity.bought_together,
    sketches.frequent_products,
]


@pytest.fixture(scope="module")
def stored(spark, awkward_dir, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("star")))
    warehouse.store_star(store, read_clean_lines(spark, awkward_dir))
    return warehouse.read_star_sales(store)


@pytest.mark.parametrize("operator", OPERATORS)
def test_star_schema_results_match_clean_lines(spark, awkward_dir, stored, operator):
    source_sales = read_sales(spark, awkward_dir)
    assert_same_rows(
        *run_concurrently(
            spark,
            lambda: collect_tuples(operator(stored)),
            lambda: collect_tuples(operator(source_sales)),
        )
    )


def test_fact_shuffle_excludes_calendar_columns(
    wide_spark, awkward_dir, tmp_path, capsys
):
    store = TableStore(wide_spark, str(tmp_path))
    warehouse.store_star(store, read_clean_lines(wide_spark, awkward_dir))
    flat_sales_df = warehouse.read_flat_sales(store)
    flat_sales_df.explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    fact_exchanges = [columns for columns in exchanges if "invoice_no" in columns]
    assert fact_exchanges and not any(
        "month_name" in columns for columns in fact_exchanges
    )
    assert flat_sales_df.columns[-5:] == [
        "day_name",
        "customer_id",
        "country",
        "stock_code",
        "description",
    ]
