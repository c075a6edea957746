"""DuckDB SQL for customer metrics, scores and segment reports."""

from tillhouse.queries.common_sql import (
    LABELLED_CTE,
    METRICS_CTE,
    SALES_CTE,
    round_half_up_sql,
)


def _build_scores_sql(metrics_table: str, partition_by: str = "1") -> str:
    """Build SQL that computes RFM scores within each partition of a metrics table.

    Values (up to four decimal places) are scaled to integers and multiplied by 4 so their quartiles are integers too.
    """
    over_clause = f"OVER (PARTITION BY {partition_by})"
    return f"""
    SELECT * EXCLUDE (days, spend, day_edges, spend_edges, place, n),
           (4 - len(list_filter(day_edges, lambda edge: edge < days)))::INT AS r_score,
           if(n = 1, 1, greatest(1, ceil(4 * place / (n - 1))))::INT AS f_score,
           (1 + len(list_filter(spend_edges, lambda edge: edge < spend)))::INT AS m_score,
           r_score + f_score + m_score AS rfm_score
    FROM (
        SELECT *, quantile_cont(days, [0.25, 0.5, 0.75]) {over_clause} AS day_edges,
               quantile_cont(spend, [0.25, 0.5, 0.75]) {over_clause} AS spend_edges,
               row_number() OVER (PARTITION BY {partition_by} ORDER BY frequency, customer_id) - 1 AS place,
               count(*) {over_clause} AS n
        FROM (SELECT *, 4 * recency_days AS days, (40000 * monetary)::DOUBLE AS spend FROM {metrics_table})
    )"""


def _build_z_score_sql(metric: str) -> str:
    return f"""if(min({metric}) OVER () = max({metric}) OVER (), 0,
              ({metric} - avg({metric}) OVER ()) / stddev_pop({metric}) OVER ())"""


_POINTS_CTE = f"""
points AS (
    SELECT customer_id, {_build_z_score_sql("recency_days")} AS z_recency,
           {_build_z_score_sql("frequency")} AS z_frequency, {_build_z_score_sql("monetary::DOUBLE")} AS z_monetary
    FROM metrics
)"""

_SCORE_COLUMNS = "recency_days, frequency, monetary::DOUBLE AS monetary, r_score, f_score, m_score, rfm_score"

RFM_SCORES = f"WITH {SALES_CTE}, {METRICS_CTE} SELECT customer_id, {_SCORE_COLUMNS} FROM ({_build_scores_sql('metrics')})"

RFM_SCORES_BY_COUNTRY = f"""
WITH {SALES_CTE}, {METRICS_CTE}
SELECT customer_id, country, {_SCORE_COLUMNS} FROM ({_build_scores_sql("metrics", "country")})
"""

RFM_SCORE_MIGRATION = f"""
WITH {SALES_CTE}, {METRICS_CTE},
older AS (SELECT * FROM sales WHERE full_date <= (SELECT max(full_date) FROM sales) - 90),
earlier_metrics AS (
    SELECT customer_id::VARCHAR AS customer_id,
           (SELECT max(full_date) FROM older) - max(full_date) + 1 AS recency_days,
           count(*) AS frequency, sum(line_revenue) AS monetary
    FROM older GROUP BY customer_id
)
SELECT earlier.rfm_score AS earlier_score, later.rfm_score AS current_score, count(*) AS customers,
       sum(later.monetary - coalesce(earlier.monetary, 0))::DOUBLE AS recent_revenue
FROM ({_build_scores_sql("metrics")}) later LEFT JOIN ({_build_scores_sql("earlier_metrics")}) earlier USING (customer_id)
GROUP BY ALL
"""

MONTHLY_RFM_SNAPSHOTS = f"""
WITH {SALES_CTE}, snapshots AS (SELECT DISTINCT last_day(full_date) + 1 AS snapshot_date FROM sales)
SELECT snapshot_date, customer_id::VARCHAR AS customer_id,
       (snapshot_date - max(full_date))::INT AS recency_days,
       count(*) AS frequency, sum(line_revenue)::DOUBLE AS monetary
FROM snapshots JOIN sales ON full_date < snapshot_date
GROUP BY snapshot_date, customer_id
"""

STANDARDIZED_RFM = (
    f"WITH {SALES_CTE}, {METRICS_CTE}, {_POINTS_CTE} SELECT * FROM points"
)

NEAREST_SEGMENTS = f"""
WITH {SALES_CTE}, {METRICS_CTE}, {LABELLED_CTE}, {_POINTS_CTE},
centres AS (
    SELECT segment_label, [avg(z_recency), avg(z_frequency), avg(z_monetary)] AS centre
    FROM points JOIN labels USING (customer_id) GROUP BY segment_label
)
SELECT customer_id, segment_label, list_distance([z_recency, z_frequency, z_monetary], centre) AS distance
FROM (SELECT * FROM points ANTI JOIN labels USING (customer_id)) LEFT JOIN centres ON true
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance, segment_label) = 1
"""

SEGMENT_SUMMARY = f"""
WITH {SALES_CTE}, {METRICS_CTE}, {LABELLED_CTE}
SELECT segment_label, count(*) AS customers, avg(recency_days) AS avg_recency,
       avg(frequency) AS avg_frequency, avg(monetary::DOUBLE) AS avg_monetary,
       sum(monetary)::DOUBLE AS total_monetary
FROM labelled GROUP BY segment_label
"""

SEGMENT_DISTRIBUTION = f"""
SELECT segment_label, customers, {round_half_up_sql("100 * customers", "sum(customers) OVER ()", 1)} AS pct_customers,
       avg_monetary AS avg_revenue, avg_frequency, avg_recency
FROM ({SEGMENT_SUMMARY})
"""

RFM_SCATTER_POINTS = f"""
WITH {SALES_CTE}, {METRICS_CTE}, {LABELLED_CTE}
SELECT customer_id, recency_days, frequency, monetary::DOUBLE AS monetary, segment_label,
       least(2 * frequency, 200)::INT AS weight
FROM labelled
"""

SEGMENT_MONTHLY_REVENUE = f"""
WITH {SALES_CTE}
SELECT period, segment_label, sum(line_revenue)::DOUBLE AS revenue, count(DISTINCT invoice_no) AS orders,
       count(DISTINCT customer_id) AS customers,
       sum(line_revenue)::DOUBLE / sum(sum(line_revenue)) OVER (PARTITION BY period)::DOUBLE AS revenue_share
FROM sales LEFT JOIN segment_labels USING (customer_id) GROUP BY period, segment_label
"""

CUSTOMER_DETAILS = f"""
WITH {SALES_CTE}, {METRICS_CTE}, {LABELLED_CTE}
SELECT customer_id, m.country, l.recency_days, l.frequency, l.monetary::DOUBLE AS monetary, l.segment_label
FROM metrics m LEFT JOIN labelled l USING (customer_id)
"""

ANSWERED_LOOKUPS = rf"""
SELECT request_id, details.*
FROM customer_lookups JOIN ({CUSTOMER_DETAILS}) details
  ON customer_id = regexp_replace(typed_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
"""

COHORT_RETENTION = f"""
WITH {SALES_CTE},
dated AS (SELECT *, date_trunc('month', min(full_date) OVER (PARTITION BY customer_id)) AS joined FROM sales),
activity AS (
    SELECT joined, date_diff('month', joined, full_date) AS months_since,
           count(DISTINCT customer_id) AS active, sum(line_revenue) AS spent
    FROM dated GROUP BY ALL
),
calendar AS (
    SELECT *,
           unnest(range(date_diff('month', joined, last_date) + 1)) AS months_since
    FROM (SELECT joined, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY joined),
         (SELECT max(full_date) AS last_date FROM sales)
)
SELECT strftime(joined, '%Y-%m') AS cohort, months_since::INT AS months_since, cohort_size,
       coalesce(active, 0) AS active_customers, coalesce(active, 0) / cohort_size AS retention,
       coalesce(spent, 0)::DOUBLE AS revenue,
       (sum(spent) OVER (PARTITION BY joined ORDER BY months_since))::DOUBLE / cohort_size
           AS value_per_customer
FROM calendar LEFT JOIN activity USING (joined, months_since)
"""
