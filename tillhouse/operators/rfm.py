"""Customer recency, frequency and monetary (RFM) metrics and their quartile scores.

Recency is the number of days from a customer's last purchase to the day after the latest sale
in the dataset. Frequency counts sales lines, not invoices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    collect_set,
    count,
    datediff,
    explode,
    expr,
    lead,
    lit,
    sort_array,
)

from tillhouse.cluster.distribution import with_group_values
from tillhouse.cluster.scratch import materialize
from tillhouse.functions.calendar import month_start
from tillhouse.operators.quantiles import ScoreSpec, with_quantile_scores
from tillhouse.operators.sales import CUSTOMER_TOTALS, Sales
from tillhouse.operators.star import Aggregate

METRICS = ("recency_days", "frequency", "monetary")


def get_latest_date(df: DataFrame, column: str) -> Column:
    """Return the maximum date in ``column`` as a literal, or a null literal if ``df`` is empty."""
    return lit(df.agg(F.max(column)).first()[0]).cast("date")


def with_recency(totals: DataFrame) -> DataFrame:
    """Add ``recency_days`` to ``totals``, which should be materialized and cover all customers."""
    latest_date = get_latest_date(totals, "last_purchase")
    return totals.withColumn("recency_days", datediff(latest_date, "last_purchase") + 1)


def compute_rfm_metrics(sales: Sales, *extra_columns: str) -> DataFrame:
    """Return one row per ``customer_id`` with the RFM metrics and the customer's ``extra_columns``."""
    totals = materialize(sales.customer_totals(with_country="country" in extra_columns))
    return with_recency(totals).select("customer_id", *extra_columns, *METRICS)


def _build_score_specs(prefix: str = "") -> list[ScoreSpec]:
    return [
        ScoreSpec(f"{prefix}r_score", f"{prefix}recency_days", reverse=True),
        ScoreSpec(f"{prefix}f_score", f"{prefix}frequency", split_ties=True),
        ScoreSpec(f"{prefix}m_score", f"{prefix}monetary"),
    ]


def _sum_scores(specs: Sequence[ScoreSpec]) -> Column:
    return expr(" + ".join(spec.name for spec in specs))


def with_rfm_scores(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the three quartile scores and their sum ``rfm_score``, within each ``by`` group.

    Frequency ties are common, so they are broken by customer id, compared as a string.
    """
    specs = _build_score_specs()
    return with_quantile_scores(metrics, "customer_id", specs, by).withColumn(
        "rfm_score", _sum_scores(specs)
    )


def score_migration(sales: Sales, days: int = 90) -> DataFrame:
    """Aggregate customer counts and recent revenue by RFM score ``days`` ago and current RFM score.

    The earlier score is null for customers with no purchases as of that date.
    """
    latest_date = get_latest_date(sales.lines, "full_date")
    lines_with_age = sales.lines.withColumn("age", datediff(latest_date, "full_date"))
    # Scores depend only on recency order, so both periods can use the same reference date.
    totals = lines_with_age.groupBy("customer_key").agg(
        F.min("age").alias("recency_days"),
        count("*").alias("frequency"),
        F.sum("line_revenue").alias("monetary"),
        expr(f"min(age) FILTER (WHERE age >= {days}) AS earlier_recency_days"),
        expr(f"sum(1) FILTER (WHERE age >= {days}) AS earlier_frequency"),
        expr(f"sum(line_revenue) FILTER (WHERE age >= {days}) AS earlier_monetary"),
    )
    metrics = materialize(sales.with_customer(totals, "customer_id", even=True))
    earlier_specs = _build_score_specs("earlier_")
    current_specs = _build_score_specs()
    return (
        with_quantile_scores(metrics, "customer_id", earlier_specs + current_specs)
        .groupBy(
            _sum_scores(earlier_specs).alias("earlier_score"),
            _sum_scores(current_specs).alias("current_score"),
        )
        .agg(
            count("*").alias("customers"),
            expr("sum(monetary - coalesce(earlier_monetary, 0)) AS recent_revenue"),
        )
    )


def monthly_snapshots(sales: Sales) -> DataFrame:
    """Return each customer's RFM metrics as of the first day after each month with any sales.

    Running totals are computed over a customer's active months, so window size is bounded by the
    number of months. They are then forward-filled until the customer's next active month.
    """
    next_month_start = add_months(month_start("full_date"), 1).alias("since")
    aggregates = map(Aggregate.of_lines, CUSTOMER_TOTALS)
    monthly_totals = materialize(
        sales.lines.groupBy("customer_key", next_month_start).agg(*aggregates)
    )
    customer_window = Window.partitionBy("customer_key").orderBy("since")
    running_totals = monthly_totals.withColumns(
        {
            "frequency": F.sum("frequency").over(customer_window),
            "monetary": F.sum("monetary").over(customer_window),
            "until": lead("since").over(customer_window),
        }
    )
    snapshot_dates = monthly_totals.agg(sort_array(collect_set("since")).alias("dates"))
    start_sql = "array_position(dates, since)"
    end_sql = "coalesce(array_position(dates, until), size(dates) + 1)"
    fill_dates = expr(f"slice(dates, int({start_sql}), int({end_sql} - {start_sql}))")
    return (
        with_group_values(
            sales.with_customer(running_totals, "customer_id", even=True),
            snapshot_dates,
        )
        .withColumn("snapshot_date", explode(fill_dates))
        .withColumn("recency_days", datediff("snapshot_date", "last_purchase"))
        .select("snapshot_date", "customer_id", *METRICS)
    )
