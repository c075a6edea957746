"""DuckDB SQL equivalents of the warehouse tables and their incremental updates."""

from tillhouse.queries.common_sql import (
    IS_SALE,
    MERGED_CTE,
    SALES_CTE,
    round_half_up_sql,
)
from tillhouse.queries.ingest_sql import CLEAN_CSV_LINES, VALID_SALES
from tillhouse.queries.streams_sql import UPDATED_COUNTRY_REVENUE

DATE_DIMENSION = f"""
WITH {SALES_CTE}
SELECT DISTINCT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date, year(full_date)::INT AS year,
       quarter(full_date)::INT AS quarter, month(full_date)::INT AS month,
       monthname(full_date) AS month_name, weekofyear(full_date)::INT AS week,
       (isodow(full_date) - 1)::INT AS day_of_week, dayname(full_date) AS day_name
FROM sales
"""

CUSTOMER_DIMENSION = f"""
WITH {SALES_CTE}
SELECT row_number() OVER (ORDER BY min(src_order)) AS customer_key,
       customer_id::VARCHAR AS customer_id, home AS country
FROM sales GROUP BY customer_id, home
"""

PRODUCT_DIMENSION = f"""
WITH {SALES_CTE}
SELECT row_number() OVER (ORDER BY min(src_order)) AS product_key, stock_code, item AS description
FROM sales GROUP BY stock_code, item
"""

FACT_SALES = f"""
WITH {SALES_CTE},
firsts AS (
    SELECT *, min(src_order) OVER (PARTITION BY customer_id) AS customer_seen,
           min(src_order) OVER (PARTITION BY stock_code) AS product_seen
    FROM sales
)
SELECT invoice_no, strftime(full_date, '%Y%m%d')::INT AS date_key,
       dense_rank() OVER (ORDER BY customer_seen) AS customer_key,
       dense_rank() OVER (ORDER BY product_seen) AS product_key,
       quantity, unit_price, line_revenue::DECIMAL(29, 4) AS line_revenue
FROM firsts
"""

FLAT_SALES = f"""
WITH {SALES_CTE}
SELECT invoice_no, quantity, unit_price, line_revenue::DECIMAL(29, 4) AS line_revenue,
       days.* EXCLUDE (date_key), customer_id::VARCHAR AS customer_id, home AS country,
       stock_code, item AS description
FROM sales JOIN ({DATE_DIMENSION}) days ON days.full_date = sales.full_date
"""

QUARTERLY_METRICS = f"""
WITH {SALES_CTE}
SELECT year(full_date)::INT AS year, quarter(full_date)::INT AS quarter, home AS country,
       sum(line_revenue)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units,
       count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers,
       count(DISTINCT item) AS distinct_items
FROM sales GROUP BY ALL
"""

FIRST_SEEN_CONFLICTS = f"""
WITH {SALES_CTE},
sightings AS (
    SELECT 'customer' AS dimension, customer_id::VARCHAR AS natural_key, country AS line_value,
           home AS kept_value, line_revenue, full_date
    FROM sales
    UNION ALL
    SELECT 'product', stock_code, description, item, line_revenue, full_date FROM sales
)
SELECT dimension, natural_key, line_value, kept_value, count(*) AS line_count,
       sum(line_revenue)::DOUBLE AS revenue, min(full_date) AS first_date, max(full_date) AS last_date
FROM sightings WHERE line_value IS DISTINCT FROM kept_value GROUP BY ALL
"""

MERGED_SALES = f"""
WITH {SALES_CTE}, {MERGED_CTE}
SELECT * REPLACE (customer_id::VARCHAR AS customer_id, line_revenue::DECIMAL(29, 4) AS line_revenue)
FROM merged
"""

EXTENDED_DIMENSIONS = f"""
WITH lines AS (
    SELECT false AS is_new, NULL::TIMESTAMP AS received_at, src_order AS place,
           customer_id, country, stock_code, description
    FROM invoice_lines WHERE {IS_SALE}
    UNION ALL
    SELECT true, received_at, line_id, customer_id, country, stock_code, description
    FROM invoice_updates WHERE {IS_SALE}
),
sightings AS (
    SELECT *, 'customer' AS dimension, customer_id::VARCHAR AS natural_key, country AS attribute FROM lines
    UNION ALL
    SELECT *, 'product', stock_code, description FROM lines
),
members AS (
    SELECT * FROM sightings
    QUALIFY row_number() OVER (PARTITION BY dimension, natural_key ORDER BY is_new, received_at, place) = 1
)
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY is_new, received_at, place) AS surrogate_key,
       natural_key, attribute, is_new
FROM members
"""

RESTATED_DAILY_REVENUE = f"""
WITH {SALES_CTE}, {MERGED_CTE},
before AS (SELECT full_date, sum(line_revenue) AS was FROM sales GROUP BY full_date),
after AS (SELECT full_date, sum(line_revenue) AS now FROM merged GROUP BY full_date)
SELECT full_date, was::DOUBLE AS previous_revenue, now::DOUBLE AS daily_revenue,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed'
            WHEN was = now THEN 'same' ELSE 'changed' END AS status
FROM before FULL JOIN after USING (full_date)
"""

UPDATED_COUNTRY_RANKING = f"""
WITH countries AS ({UPDATED_COUNTRY_REVENUE})
SELECT row_number() OVER (ORDER BY revenue DESC, country NULLS LAST)::INT AS rank, country, revenue, orders,
       {round_half_up_sql("100 * revenue::DECIMAL(30, 4)", "SELECT max(revenue) FROM countries", 1)} AS pct_of_leader
FROM countries QUALIFY rank <= 20
"""

PURCHASES_BY_CHANNEL = f"""
WITH channels AS (
    SELECT *, false AS exported FROM ({VALID_SALES})
    UNION ALL BY NAME
    SELECT *, true AS exported FROM ({CLEAN_CSV_LINES})
    WHERE file_name IN (SELECT min(file_name) FROM export_files GROUP BY content)
),
placed AS (
    SELECT *, row_number() OVER (ORDER BY exported, src_order, file_name, record_no) AS place FROM channels
)
SELECT customer_id, row_number() OVER (ORDER BY min(place)) AS customer_key,
       first(country ORDER BY place) AS country,
       count(*) FILTER (NOT exported) AS history_lines,
       sum(if(exported, 0, line_revenue))::DOUBLE AS history_revenue,
       count(*) FILTER (exported) AS export_lines,
       sum(if(exported, line_revenue, 0))::DOUBLE AS export_revenue,
       count(DISTINCT [stock_code]) AS products, max(invoice_date)::DATE AS last_purchase
FROM placed GROUP BY customer_id
"""
