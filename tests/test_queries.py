"""Compare each built-in query with its reference SQL on sample, edge-case and empty datasets."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tests.support import (
    assert_same_rows,
    make_invoice_line,
    recorded_plans,
    collect_tuples,
    run_duckdb_sql,
    write_tables,
)
from tillhouse.queries import (
    baskets,
    baskets_sql,
    customers,
    customers_sql,
    estimates,
    estimates_sql,
    exports,
    exports_sql,
    forecasts,
    forecasts_sql,
    ingest,
    ingest_sql,
    revenue,
    revenue_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)

# Queries mapped to None have no single correct result; their own test modules check their invariants.
SQL_BY_QUERY = {
    ingest.read_sales_csv: ingest_sql.READ_SALES_CSV,
    ingest.clean_csv_lines: ingest_sql.CLEAN_CSV_LINES,
    ingest.quarantine_csv_lines: ingest_sql.QUARANTINE_CSV_LINES,
    ingest.audit_export_files: ingest_sql.AUDIT_EXPORT_FILES,
    ingest.load_warehouse: ingest_sql.LOAD_WAREHOUSE,
    ingest.filter_valid_sales: ingest_sql.VALID_SALES,
    ingest.cleaning_loss_by_month: ingest_sql.CLEANING_LOSS_BY_MONTH,
    ingest.repeated_sale_lines: ingest_sql.DUPLICATE_SALE_LINES,
    ingest.match_returns_to_sales: ingest_sql.MATCHED_RETURNS,
    warehouse.build_dim_date: warehouse_sql.DATE_DIMENSION,
    warehouse.build_dim_customer: warehouse_sql.CUSTOMER_DIMENSION,
    warehouse.build_dim_product: warehouse_sql.PRODUCT_DIMENSION,
    warehouse.build_fact_sales: warehouse_sql.FACT_SALES,
    warehouse.star_join: warehouse_sql.FLAT_SALES,
    warehouse.query_stored_warehouse: warehouse_sql.QUARTERLY_METRICS,
    warehouse.first_seen_conflicts: warehouse_sql.FIRST_SEEN_CONFLICTS,
    warehouse.merge_invoice_updates: warehouse_sql.MERGED_SALES,
    warehouse.upsert_dimension_keys: warehouse_sql.EXTENDED_DIMENSIONS,
    warehouse.refresh_daily_revenue: warehouse_sql.RESTATED_DAILY_REVENUE,
    warehouse.revenue_by_country_after_updates: warehouse_sql.UPDATED_COUNTRY_RANKING,
    warehouse.merge_sales_channels: warehouse_sql.PURCHASES_BY_CHANNEL,
    revenue.warehouse_summary: revenue_sql.WAREHOUSE_SUMMARY,
    revenue.revenue_by_country: revenue_sql.REVENUE_BY_COUNTRY,
    revenue.top_products: revenue_sql.TOP_PRODUCTS,
    revenue.top_descriptions: revenue_sql.TOP_DESCRIPTIONS,
    revenue.product_revenue_ranking: revenue_sql.PRODUCT_REVENUE_RANKING,
    revenue.top_products_by_country_month: revenue_sql.TOP_PRODUCTS_BY_COUNTRY_MONTH,
    revenue.monthly_revenue: revenue_sql.MONTHLY_REVENUE,
    revenue.daily_revenue: revenue_sql.DAILY_REVENUE,
    revenue.weekday_month_revenue: revenue_sql.WEEKDAY_MONTH_REVENUE,
    revenue.weekday_month_pivot: revenue_sql.WEEKDAY_MONTH_PIVOT,
    customers.rfm_scores: customers_sql.RFM_SCORES,
    customers.rfm_scores_by_country: customers_sql.RFM_SCORES_BY_COUNTRY,
    customers.rfm_score_migration: customers_sql.RFM_SCORE_MIGRATION,
    customers.monthly_rfm_snapshots: customers_sql.MONTHLY_RFM_SNAPSHOTS,
    customers.standardize_rfm: customers_sql.STANDARDIZED_RFM,
    customers.segment_customers: None,
    customers.compare_segment_counts: None,
    customers.assign_new_customers: customers_sql.NEAREST_SEGMENTS,
    customers.refine_segments: None,
    customers.segment_summary: customers_sql.SEGMENT_SUMMARY,
    customers.segment_distribution: customers_sql.SEGMENT_DISTRIBUTION,
    customers.rfm_scatter_points: customers_sql.RFM_SCATTER_POINTS,
    customers.segment_monthly_revenue: customers_sql.SEGMENT_MONTHLY_REVENUE,
    customers.customer_details: customers_sql.CUSTOMER_DETAILS,
    customers.lookup_customers: customers_sql.ANSWERED_LOOKUPS,
    customers.customer_cohort_retention: customers_sql.COHORT_RETENTION,
    baskets.basket_lines: baskets_sql.BASKET_LINES,
    baskets.top_basket_items: baskets_sql.TOP_BASKET_ITEMS,
    baskets.build_baskets: baskets_sql.BASKETS,
    baskets.sample_baskets: None,
    baskets.frequent_itemsets: baskets_sql.FREQUENT_ITEMSETS,
    baskets.mine_basket_rules: baskets_sql.HOME_MARKET_RULES,
    baskets.mine_rules_all_items: baskets_sql.RULES_WITH_ALL_MEASURES,
    baskets.rules_by_country: baskets_sql.RULES_BY_COUNTRY,
    baskets.rules_from_sample: None,
    baskets.publish_top_rules: baskets_sql.TOP_RULES,
    baskets.read_stored_rules: baskets_sql.PUBLISHED_RULES,
    baskets.recheck_stored_rules: baskets_sql.RECHECKED_RULES,
    baskets.recommend_from_rules: baskets_sql.RECOMMENDATIONS,
    baskets.validate_rules_on_later_sales: baskets_sql.VALIDATED_RULES,
    baskets.bought_together: baskets_sql.BOUGHT_TOGETHER,
    baskets.product_affinity_groups: baskets_sql.AFFINITY_GROUPS,
    forecasts.run_revenue_forecast: forecasts_sql.FORECAST_SUMMARY,
    forecasts.fit_trend: forecasts_sql.REVENUE_TREND,
    forecasts.forecast_revenue: forecasts_sql.FORECAST_REVENUE,
    forecasts.actual_vs_forecast: forecasts_sql.ACTUAL_VS_FORECAST,
    forecasts.thinned_forecast_timeline: forecasts_sql.DOWNSAMPLED_FORECAST_TIMELINE,
    forecasts.forecast_by_country: forecasts_sql.FORECAST_BY_COUNTRY,
    forecasts.forecast_with_weekday_effects: forecasts_sql.WEEKDAY_FORECAST,
    forecasts.product_revenue_trends: forecasts_sql.PRODUCT_REVENUE_TRENDS,
    forecasts.backtest_revenue_forecast: forecasts_sql.FORECAST_ERRORS,
    forecasts.unusual_revenue_days: forecasts_sql.DAILY_REVENUE_OUTLIERS,
    estimates.approx_order_counts: None,
    estimates.approx_rfm_quartiles: None,
    estimates.approx_frequent_products: estimates_sql.FREQUENT_PRODUCTS,
    exports.export_reports: exports_sql.REPORT_STATUSES,
    exports.export_api_json: exports_sql.SERVICE_TOTALS,
    exports.run_all_from_csv: exports_sql.RUN_TOTALS,
    exports.report_full_run: None,
    streams.stream_load_export_files: streams_sql.LOADED_FILES,
    streams.stream_daily_revenue: streams_sql.DAILY_TOTALS,
    streams.stream_customer_rfm: streams_sql.CUSTOMER_METRICS,
    streams.stream_top_products: streams_sql.TOP_PRODUCTS_PER_WINDOW,
    streams.stream_product_pairs: streams_sql.PRODUCT_PAIRS,
    streams.stream_adapt_segments: None,
    streams.stream_route_late_lines: streams_sql.ROUTED_LINES,
    streams.stream_upsert_invoices: streams_sql.CURRENT_INVOICES,
    streams.stream_revenue_by_country: streams_sql.UPDATED_COUNTRY_REVENUE,
}

CASES = [
    pytest.param((query, data), id=f"{query.__name__}-{data}")
    for data in ("sample", "awkward", "no_sales")
    for query, sql in SQL_BY_QUERY.items()
    if sql or data != "sample"
]


class QueryResult(NamedTuple):
    columns: list
    rows: list
    plan: str
    expected: tuple | None


@pytest.fixture(scope="module")
def outcomes(request, spark, wide_spark, sample_dir, awkward_dir, tmp_path_factory):
    """Run the selected cases concurrently, since query planning dominates their runtime."""
    no_sales_dir = write_tables(
        tmp_path_factory.mktemp("no_sales"),
        invoice_lines=[make_invoice_line(quantity=-1)],
        rule_files=[
            (
                "rules.json",
                '[{"antecedents": ["A"], "consequents": ["B"], "confidence": 1}]',
            )
        ],
    )
    setups = {
        "sample": (spark, sample_dir),
        "awkward": (wide_spark, awkward_dir),
        "no_sales": (spark.newSession(), no_sales_dir),
    }

    def run_case(query, dataset):
        session, data_dir = setups[dataset]
        with recorded_plans(session) as plans:
            result_df = query(session, data_dir)
            rows = collect_tuples(result_df)
        plan = "".join(plans)
        return QueryResult(
            result_df.columns,
            rows,
            plan,
            SQL_BY_QUERY[query] and run_duckdb_sql(data_dir, SQL_BY_QUERY[query]),
        )

    items = [item for item in request.session.items if item.module is request.module]
    selected_cases = [item.callspec.params["case"] for item in items]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_case, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
def test_query_matches_reference_sql_without_cross_join(case, outcomes):
    outcome = outcomes[case].result()
    assert "Physical Plan" in outcome.plan
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in outcome.plan
    if outcome.expected:
        expected_columns, expected_rows = outcome.expected
        assert outcome.columns == expected_columns
        assert_same_rows(outcome.rows, expected_rows)
    if case[1] != "no_sales":
        assert outcome.rows, "the tables give this query nothing to find"
    elif case[0] is exports.report_full_run:
        assert Counter(step for step, *_ in outcome.rows) == {
            "load": 6,
            "rules": 2,
            "reports": 7,
        }
    elif not outcome.expected:
        assert outcome.rows == []
