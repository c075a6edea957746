"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

IS_SALE = """quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL
      AND description IS NOT NULL AND invoice_date IS NOT NULL"""

AMOUNT = "quantity * unit_price::DECIMAL(28, 4)"

# Valid sales, with each customer's first country as `home` and each product's first description as `item`.
SALES_FROM_LINES_CTE = f"""
sales AS (
    SELECT *, invoice_date::DATE AS full_date, strftime(invoice_date, '%Y-%m') AS period,
           {AMOUNT} AS line_revenue,
           first_value(country) OVER (PARTITION BY customer_id ORDER BY src_order) AS home,
           first_value(description) OVER (PARTITION BY stock_code ORDER BY src_order) AS item
    FROM source_lines
    WHERE {IS_SALE}
)"""

SALES_CTE = f"source_lines AS (SELECT * FROM invoice_lines), {SALES_FROM_LINES_CTE}"

METRICS_CTE = """
metrics AS (
    SELECT customer_id::VARCHAR AS customer_id, home AS country, max(full_date) AS last_purchase,
           ((SELECT max(full_date) FROM sales) - max(full_date) + 1)::INT AS recency_days,
           count(*) AS frequency, sum(line_revenue) AS monetary
    FROM sales GROUP BY customer_id, home
)"""

LABELLED_CTE = """
labels AS (SELECT customer_id::VARCHAR AS customer_id, segment_label FROM segment_labels),
labelled AS (SELECT * FROM metrics JOIN labels USING (customer_id))"""

SERIES_CTE = """
series AS (
    SELECT full_date, (row_number() OVER (ORDER BY full_date) - 1)::INT AS day_index,
           sum(line_revenue)::DOUBLE AS daily_revenue
    FROM sales GROUP BY full_date
)"""

# Aggregate expressions for the least-squares regression of daily_revenue on day_index.
LINEAR_FIT_AGGREGATES = """
    count(*) AS n, max(full_date) AS last_date,
    if(count(*) = 1, 0, regr_slope(daily_revenue, day_index)) AS slope,
    if(count(*) = 1, max(daily_revenue), regr_intercept(daily_revenue, day_index)) AS intercept,
    CASE WHEN count(*) = 1 THEN NULL WHEN min(daily_revenue) = max(daily_revenue) THEN 1
         ELSE regr_r2(daily_revenue, day_index) END AS r2"""

HORIZONS_CTE = "horizons AS (SELECT h::INT AS h FROM range(1, 31) AS days(h))"

FORECAST_CTE = f"""{HORIZONS_CTE},
fit AS (SELECT {LINEAR_FIT_AGGREGATES} FROM series HAVING count(*) > 0),
forecast AS (
    SELECT last_date + h AS full_date, intercept + slope * (n - 1 + h) AS exact,
           round(exact::DECIMAL(38, 8), 2)::DOUBLE AS forecasted_revenue
    FROM fit, horizons
)"""

# Current sales after merging the update feed into the historical data.
MERGED_CTE = f"""
feed AS (SELECT DISTINCT * FROM invoice_updates),
standing AS (
    SELECT * FROM feed
    QUALIFY invoice_no IS NULL OR received_at = max(received_at) OVER (PARTITION BY invoice_no)
),
merged AS (
    SELECT 'history' AS origin, src_order AS source_id, invoice_no, full_date, customer_id,
           stock_code, quantity, unit_price, line_revenue
    FROM sales WHERE NOT EXISTS (SELECT 1 FROM feed WHERE feed.invoice_no = sales.invoice_no)
    UNION ALL
    SELECT 'update', line_id, invoice_no, invoice_date::DATE, customer_id,
           stock_code, quantity, unit_price, {AMOUNT}
    FROM standing WHERE {IS_SALE}
)"""


def round_half_up_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for a ratio rounded half up to ``scale`` decimal places using exact integer arithmetic.

    Both operands must be positive and have at most four decimal places.
    """
    scaled_numerator, scaled_denominator = (
        f"(({operand}) * 10000)::HUGEINT" for operand in (numerator, denominator)
    )
    return f"((2 * {10**scale} * {scaled_numerator} + {scaled_denominator}) // (2 * {scaled_denominator}))::DOUBLE / {10**scale}"
