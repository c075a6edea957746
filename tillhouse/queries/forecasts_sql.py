"""DuckDB SQL for trends and forecasts."""

from tillhouse.queries.common_sql import (
    FORECAST_CTE,
    HORIZONS_CTE,
    LINEAR_FIT_AGGREGATES,
    SALES_CTE,
    SERIES_CTE,
)

FORECAST_SUMMARY = f"""
WITH {SALES_CTE}, {SERIES_CTE}, {FORECAST_CTE}
SELECT 'LinearRegression' AS model, round(r2::DECIMAL(38, 12), 4)::DOUBLE AS r2_score,
       round(slope::DECIMAL(38, 8), 2)::DOUBLE AS slope_per_day,
       round(intercept::DECIMAL(38, 8), 2)::DOUBLE AS intercept,
       last_date + 1 AS forecast_start, last_date + 30 AS forecast_end,
       (SELECT round(avg(exact)::DECIMAL(38, 8), 2)::DOUBLE FROM forecast) AS avg_forecasted_daily_revenue
FROM fit
"""

REVENUE_TREND = f"""
WITH {SALES_CTE}, {SERIES_CTE}, {FORECAST_CTE}
SELECT n::INT AS sale_days, slope AS slope_per_day, intercept, r2 AS r2_score,
       intercept + slope * n AS next_revenue
FROM fit
"""

FORECAST_REVENUE = f"WITH {SALES_CTE}, {SERIES_CTE}, {FORECAST_CTE} SELECT full_date, forecasted_revenue FROM forecast"

ACTUAL_VS_FORECAST = f"""
WITH {SALES_CTE}, {SERIES_CTE}, {FORECAST_CTE}
SELECT full_date, daily_revenue AS revenue, 'actual' AS kind FROM series
UNION ALL
SELECT full_date, forecasted_revenue, 'forecast' FROM forecast
"""

DOWNSAMPLED_FORECAST_TIMELINE = f"""
WITH {SALES_CTE}, {SERIES_CTE}, {FORECAST_CTE},
points AS (
    SELECT full_date, daily_revenue AS revenue, 'actual' AS kind FROM series WHERE day_index % 3 = 0
    UNION ALL
    SELECT full_date, forecasted_revenue, 'forecast' FROM forecast
)
SELECT (row_number() OVER (ORDER BY full_date) - 1)::INT AS point_no, * FROM points
"""

FORECAST_BY_COUNTRY = f"""
WITH {SALES_CTE}, {HORIZONS_CTE},
series AS (
    SELECT home, full_date, sum(line_revenue)::DOUBLE AS daily_revenue,
           row_number() OVER (PARTITION BY home ORDER BY full_date) - 1 AS day_index
    FROM sales GROUP BY home, full_date
),
fits AS (SELECT home, {LINEAR_FIT_AGGREGATES} FROM series GROUP BY home)
SELECT home AS country, h AS horizon, last_date + h AS full_date,
       intercept + slope * (n - 1 + h) AS forecasted_revenue
FROM fits, horizons
"""

PRODUCT_REVENUE_TRENDS = f"""
WITH {SALES_CTE},
series AS (
    SELECT stock_code, full_date, sum(line_revenue)::DOUBLE AS daily_revenue,
           row_number() OVER (PARTITION BY stock_code ORDER BY full_date) - 1 AS day_index
    FROM sales GROUP BY stock_code, full_date
),
fits AS (SELECT stock_code, {LINEAR_FIT_AGGREGATES} FROM series GROUP BY stock_code)
SELECT stock_code, n::INT AS sale_days, slope AS slope_per_day, intercept, r2 AS r2_score,
       intercept + slope * n AS next_revenue
FROM fits
"""

FORECAST_ERRORS = f"""
WITH {SALES_CTE}, {SERIES_CTE}, {HORIZONS_CTE},
cutoffs AS (
    SELECT max(full_date) AS cutoff_date FROM sales GROUP BY period
    HAVING max(full_date) <= (SELECT max(full_date) FROM sales) - 30
),
fits AS (SELECT {LINEAR_FIT_AGGREGATES} FROM cutoffs JOIN series ON full_date <= cutoff_date GROUP BY cutoff_date),
errors AS (
    SELECT last_date, n, intercept + slope * (n - 1 + h) - coalesce(daily_revenue, 0) AS miss
    FROM (SELECT * FROM fits, horizons) LEFT JOIN series ON full_date = last_date + h
)
SELECT last_date AS cutoff_date, n::INT AS train_days, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM errors GROUP BY last_date, n
"""

DAILY_REVENUE_OUTLIERS = f"""
WITH {SALES_CTE}, {SERIES_CTE}, {FORECAST_CTE},
residuals AS (
    SELECT full_date, daily_revenue, intercept + slope * day_index AS trend_revenue,
           stddev_pop(daily_revenue - intercept - slope * day_index) OVER () AS deviation
    FROM series, fit
),
buyers AS (
    SELECT full_date, customer_id, sum(line_revenue) AS spend FROM sales GROUP BY full_date, customer_id
    QUALIFY row_number() OVER (PARTITION BY full_date ORDER BY spend DESC, customer_id) = 1
)
SELECT full_date, daily_revenue, trend_revenue, (daily_revenue - trend_revenue) / deviation AS z_score,
       customer_id::VARCHAR AS top_customer_id, spend::DOUBLE AS top_customer_revenue
FROM residuals JOIN buyers USING (full_date)
WHERE deviation >= 1e-6 AND abs(z_score) > 3
"""

WEEKDAY_FORECAST = f"""
WITH {SALES_CTE}, {SERIES_CTE}, {HORIZONS_CTE},
days AS (
    SELECT dayname(full_date) AS day_name, daily_revenue AS y,
           full_date - (SELECT min(full_date) FROM series) AS t
    FROM series
),
means AS (SELECT day_name, avg(t) AS mean_t, avg(y) AS mean_y FROM days GROUP BY day_name),
trend AS (
    SELECT coalesce(sum((t - mean_t) * (y - mean_y)) / nullif(sum(pow(t - mean_t, 2)), 0), 0) AS slope
    FROM days JOIN means USING (day_name)
),
future AS (
    SELECT last_date + h AS full_date, dayname(last_date + h) AS day_name, last_date + h - first_date AS t
    FROM (SELECT min(full_date) AS first_date, max(full_date) AS last_date FROM series HAVING count(*) > 0),
         horizons
)
SELECT full_date, day_name, mean_y + (SELECT slope FROM trend) * (t - mean_t) AS forecasted_revenue
FROM future LEFT JOIN means USING (day_name)
"""
