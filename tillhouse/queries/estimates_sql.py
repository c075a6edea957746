"""DuckDB SQL for the exact equivalents of the approximate aggregations."""

from tillhouse.queries.common_sql import SALES_CTE

EXACT_ORDER_COUNTS = f"""
WITH {SALES_CTE}
SELECT ['country_month', 'country', 'month', 'all'][grouping(home, period) + 1] AS level,
       home AS country, period, sum(line_revenue)::DOUBLE AS revenue,
       count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers
FROM sales GROUP BY CUBE (home, period) HAVING count(*) > 0
"""

FREQUENT_PRODUCTS = f"""
WITH {SALES_CTE}
SELECT stock_code, count(*) AS line_count FROM sales WHERE stock_code IS NOT NULL
GROUP BY stock_code HAVING 500 * count(*) >= (SELECT count(stock_code) FROM sales)
"""
