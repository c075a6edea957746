"""DuckDB SQL for the revenue reports."""

from tillhouse.queries.common_sql import SALES_CTE, SERIES_CTE, round_half_up_sql

WAREHOUSE_SUMMARY = f"""
WITH {SALES_CTE}
SELECT count(*) AS fact_lines, count(DISTINCT customer_id) AS customers,
       (SELECT count(*) FROM (SELECT DISTINCT stock_code FROM sales)) AS products,
       round(coalesce(sum(line_revenue), 0), 2)::DOUBLE AS total_revenue,
       min(full_date)::VARCHAR || ' to ' || max(full_date)::VARCHAR AS date_range
FROM sales
"""

REVENUE_BY_COUNTRY = f"""
WITH {SALES_CTE},
countries AS (
    SELECT home AS country, sum(line_revenue) AS total, count(DISTINCT invoice_no) AS orders
    FROM sales GROUP BY home
)
SELECT row_number() OVER (ORDER BY total DESC, country NULLS LAST)::INT AS rank,
       country, total::DOUBLE AS revenue, orders,
       {round_half_up_sql("100 * total", "SELECT max(total) FROM countries", 1)} AS pct_of_leader
FROM countries QUALIFY rank <= 20
"""

PRODUCT_REVENUE_RANKING = f"""
WITH {SALES_CTE},
products AS (
    SELECT stock_code, item, sum(line_revenue) AS total, sum(quantity)::BIGINT AS units_sold
    FROM sales GROUP BY stock_code, item
)
SELECT row_number() OVER ranking AS rank, stock_code, item AS description,
       total::DOUBLE AS revenue, units_sold,
       (sum(total) OVER ranking)::DOUBLE / (sum(total) OVER ())::DOUBLE AS cumulative_share
FROM products WINDOW ranking AS (ORDER BY total DESC, stock_code NULLS LAST)
"""

TOP_PRODUCTS = f"""
SELECT rank::INT AS rank, stock_code, description, revenue, units_sold
FROM ({PRODUCT_REVENUE_RANKING}) WHERE rank <= 10
"""

TOP_DESCRIPTIONS = f"""
WITH {SALES_CTE}
SELECT row_number() OVER (ORDER BY sum(line_revenue) DESC, item)::INT AS rank,
       substring(item, 1, 35) AS description, sum(line_revenue)::DOUBLE AS revenue
FROM sales GROUP BY item QUALIFY rank <= 15
"""

TOP_PRODUCTS_BY_COUNTRY_MONTH = f"""
WITH {SALES_CTE},
products AS (
    SELECT home AS country, period, stock_code, item, sum(line_revenue) AS total,
           sum(quantity)::BIGINT AS units_sold
    FROM sales GROUP BY home, period, stock_code, item
)
SELECT country, period,
       row_number() OVER (market ORDER BY total DESC, stock_code NULLS LAST)::INT AS rank,
       stock_code, item AS description, total::DOUBLE AS revenue, units_sold,
       total::DOUBLE / (sum(total) OVER market)::DOUBLE AS revenue_share
FROM products WINDOW market AS (PARTITION BY country, period) QUALIFY rank <= 10
"""

MONTHLY_REVENUE = f"""
WITH {SALES_CTE},
months AS (
    SELECT year(full_date)::INT AS year, month(full_date)::INT AS month,
           monthname(full_date) AS month_name, period,
           sum(line_revenue)::DOUBLE AS revenue, count(DISTINCT invoice_no) AS orders
    FROM sales GROUP BY ALL
)
SELECT *, (revenue - min(revenue) OVER ())
          / nullif(max(revenue) OVER () - min(revenue) OVER (), 0) AS scaled_revenue
FROM months
"""

DAILY_REVENUE = f"WITH {SALES_CTE}, {SERIES_CTE} SELECT * FROM series"

WEEKDAY_MONTH_REVENUE = f"""
WITH {SALES_CTE}
SELECT (isodow(full_date) - 1)::INT AS day_of_week, dayname(full_date) AS day_name,
       month(full_date)::INT AS month, monthname(full_date) AS month_name,
       sum(line_revenue)::DOUBLE AS revenue
FROM sales GROUP BY ALL
"""

WEEKDAY_MONTH_PIVOT = f"""
SELECT * FROM (
    SELECT day_of_week, day_name, lower(month_name) AS month_name, revenue / 1000 AS thousands
    FROM ({WEEKDAY_MONTH_REVENUE})
) PIVOT (
    sum(thousands) FOR month_name IN ('january', 'february', 'march', 'april', 'may', 'june',
        'july', 'august', 'september', 'october', 'november', 'december')
)
"""
