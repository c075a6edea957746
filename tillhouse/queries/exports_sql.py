"""DuckDB SQL for the control totals of the exports and the full pipeline run."""

from tillhouse.queries import customers_sql, forecasts_sql, revenue_sql
from tillhouse.queries.baskets_sql import HOME_CONTENTS_CTE, build_mining_ctes
from tillhouse.queries.common_sql import FORECAST_CTE, METRICS_CTE, SERIES_CTE
from tillhouse.queries.ingest_sql import CSV_SALES


def _build_control_totals_sql(*datasets: tuple[str, str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS name, count(*) AS size, coalesce(sum({amount_col}), 0) AS total FROM ({query})"
        for name, amount_col, query in datasets
    )


_CHART_TOTALS_SQL = _build_control_totals_sql(
    (
        "01_revenue_by_country",
        "revenue",
        f"FROM ({revenue_sql.REVENUE_BY_COUNTRY}) WHERE rank <= 10",
    ),
    ("02_monthly_revenue", "revenue", revenue_sql.MONTHLY_REVENUE),
    ("03_customer_segments", "avg_revenue", customers_sql.SEGMENT_DISTRIBUTION),
    ("04_top_products", "revenue", revenue_sql.TOP_DESCRIPTIONS),
    ("05_revenue_forecast", "revenue", forecasts_sql.ACTUAL_VS_FORECAST),
    (
        "06_dow_heatmap",
        "cells",
        f"SELECT sum(revenue) / 1000 AS cells FROM ({revenue_sql.WEEKDAY_MONTH_REVENUE}) GROUP BY day_name",
    ),
    ("07_rfm_scatter", "monetary", customers_sql.RFM_SCATTER_POINTS),
)

_SERVICE_TOTALS_SQL = _build_control_totals_sql(
    ("warehouse_summary", "total_revenue", revenue_sql.WAREHOUSE_SUMMARY),
    ("top_products", "revenue", revenue_sql.TOP_PRODUCTS),
    ("segment_summary", "total_monetary", customers_sql.SEGMENT_SUMMARY),
    ("revenue_by_country", "revenue", revenue_sql.REVENUE_BY_COUNTRY),
    ("monthly_revenue", "revenue", revenue_sql.MONTHLY_REVENUE),
    ("actual_vs_forecast", "revenue", forecasts_sql.ACTUAL_VS_FORECAST),
    ("customer_detail", "monetary", customers_sql.CUSTOMER_DETAILS),
)

REPORT_STATUSES = f"SELECT name AS report, 'ok' AS status, size AS row_count, total FROM ({_CHART_TOTALS_SQL})"

SERVICE_TOTALS = (
    f"SELECT name AS dataset, size AS records, total FROM ({_SERVICE_TOTALS_SQL})"
)

RUN_TOTALS = f"""
WITH RECURSIVE {CSV_SALES}, {METRICS_CTE}, {SERIES_CTE}, {FORECAST_CTE}, {HOME_CONTENTS_CTE}, {build_mining_ctes()}
SELECT 'dim_date' AS table_name, count(*) AS row_count, NULL::DOUBLE AS amount FROM series
UNION ALL SELECT 'dim_customer', count(*), NULL FROM metrics
UNION ALL SELECT 'dim_product', count(*), NULL FROM (SELECT DISTINCT stock_code FROM sales)
UNION ALL SELECT 'fact_sales_line', count(*), coalesce(sum(line_revenue), 0)::DOUBLE FROM sales
UNION ALL SELECT 'mining_customer_segment', count(*), coalesce(sum(monetary), 0)::DOUBLE FROM metrics
UNION ALL SELECT 'frequent_itemsets', count(*), NULL FROM itemsets
UNION ALL SELECT 'association_rules', count(*), NULL FROM rules
UNION ALL SELECT 'mining_daily_revenue', count(*), coalesce(sum(daily_revenue), 0) FROM series
UNION ALL SELECT 'mining_revenue_forecast', count(*), coalesce(sum(forecasted_revenue), 0) FROM forecast
"""
