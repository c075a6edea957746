"""DuckDB SQL for the expected streaming results after all available input is processed."""

from tillhouse.queries.common_sql import (
    AMOUNT,
    IS_SALE,
    MERGED_CTE,
    METRICS_CTE,
    SALES_CTE,
)
from tillhouse.queries.ingest_sql import CSV_SALES

LOADED_FILES = f"""
WITH {CSV_SALES}
SELECT file_name, count(*) AS line_count, sum(line_revenue)::DOUBLE AS revenue,
       min(full_date) AS first_date, max(full_date) AS last_date
FROM sales GROUP BY file_name
"""

DAILY_TOTALS = f"""
WITH {SALES_CTE}
SELECT full_date, sum(line_revenue)::DOUBLE AS daily_revenue, count(*) AS line_count
FROM sales GROUP BY full_date
"""

CUSTOMER_METRICS = f"WITH {SALES_CTE}, {METRICS_CTE} SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM metrics"

TOP_PRODUCTS_PER_WINDOW = f"""
WITH {SALES_CTE},
totals AS (
    SELECT date_trunc('week', full_date)::DATE - 7 * back::INT AS window_start, stock_code,
           sum(line_revenue) AS total, sum(quantity)::BIGINT AS units_sold
    FROM sales, range(4) AS weeks(back) GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY total DESC, stock_code NULLS LAST)::INT AS rank,
       stock_code, total::DOUBLE AS revenue, units_sold
FROM totals QUALIFY rank <= 10
"""

PRODUCT_PAIRS = f"""
WITH {SALES_CTE},
contents AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS holders, count(DISTINCT invoice_no) OVER () AS n
    FROM (SELECT DISTINCT invoice_no, stock_code FROM sales
          WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL)
)
SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS freq, count(*) / a.n AS support,
       count(*) * a.n / (a.holders * b.holders) AS lift
FROM contents a JOIN contents b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.holders, b.holders, a.n HAVING 50 * count(*) >= a.n
"""

ROUTED_LINES = f"""
SELECT DISTINCT line_id, invoice_no, received_at,
       CASE WHEN ({IS_SALE}) IS NOT TRUE THEN 'rejected'
            WHEN received_at > invoice_date + INTERVAL 24 HOURS THEN 'late' ELSE 'on_time' END AS route,
       if(route = 'late', received_at::DATE - invoice_date::DATE, NULL)::INT AS days_late
FROM invoice_updates
"""

CURRENT_INVOICES = f"""
WITH lines AS (
    SELECT *, received_at = max(received_at) OVER (PARTITION BY invoice_no) AND {IS_SALE} AS counts
    FROM (SELECT DISTINCT * FROM invoice_updates) WHERE invoice_no IS NOT NULL
)
SELECT invoice_no, max(received_at) AS received_at, count(DISTINCT received_at)::INT AS versions,
       count(*) FILTER (counts) AS line_count, coalesce(sum({AMOUNT}) FILTER (counts), 0)::DOUBLE AS revenue
FROM lines GROUP BY invoice_no
"""

UPDATED_COUNTRY_REVENUE = f"""
WITH {SALES_CTE}, {MERGED_CTE},
sightings AS (
    SELECT customer_id, country, NULL::TIMESTAMP AS received_at, src_order AS place FROM sales
    UNION ALL
    SELECT customer_id, country, received_at, line_id FROM feed WHERE {IS_SALE}
),
homes AS (
    SELECT customer_id, country FROM sightings
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at NULLS FIRST, place) = 1
)
SELECT country, sum(line_revenue)::DOUBLE AS revenue, count(DISTINCT invoice_no) AS orders
FROM merged JOIN homes USING (customer_id) GROUP BY country
"""
