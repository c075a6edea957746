"""The update feed: new, late, corrected and voided invoices.

An invoice is sent whole. Its lines with one ``received_at`` are one version, and the newest version
replaces all earlier ones and the invoice's lines in the history. A version without any sale voids
its invoice. Lines without an invoice number replace nothing and are never replaced. Rows that
share a ``line_id`` are redeliveries of one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from tillhouse.cluster.distribution import lookup, ensure_staged
from tillhouse.operators.cleaning import is_sale, filter_valid_sales
from tillhouse.operators.reports import compute_daily_revenue

ON_TIME_HOURS = 24


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """The greatest ``received_at`` of each invoice number."""
    numbered = versions.filter("invoice_no IS NOT NULL")
    return numbered.groupBy("invoice_no").agg(F.max("received_at").alias("received_at"))


def drop_superseded(versions: DataFrame) -> DataFrame:
    """The rows of each invoice's newest version. A null ``received_at`` is older than any other."""
    newest = get_latest_versions(versions).withColumnRenamed("received_at", "newest")
    marked = lookup(versions, newest, ["invoice_no"], "left")
    return marked.filter("newest IS NULL OR received_at = newest").drop("newest")


def get_current_lines(updates: DataFrame) -> DataFrame:
    """The lines of the feed that stand, each once."""
    return drop_superseded(updates).distinct()


def extract_feed_sales(updates: DataFrame) -> DataFrame:
    """The sales in the feed, superseded or not, with their order of arrival as ``src_order``."""
    return filter_valid_sales(updates).withColumn(
        "src_order", struct("received_at", "line_id")
    )


def restate_daily_revenue(sales: DataFrame, updates: DataFrame) -> DataFrame:
    """The new ``daily_revenue`` of every date that the feed touches; null if no sale is left.

    Those days alone are added up again, from the history and the whole feed, so applying the result
    twice does no harm.
    """
    replaced = ensure_staged(get_latest_versions(updates).select("invoice_no"))
    withdrawn = lookup(
        sales.select("invoice_no", "full_date"), replaced, ["invoice_no"], "semi"
    )
    # An earlier, shorter feed may have stored revenue on the dates of versions superseded since.
    dates = (
        withdrawn.select("full_date")
        .union(filter_valid_sales(updates).select("full_date"))
        .distinct()
    )
    # The calendar bounds this list. As constants, the dates reach the scan of the history.
    touched = dates.toArrow()
    history = sales.filter(col("full_date").isin(touched["full_date"].to_pylist()))
    columns = ["invoice_no", "full_date", "line_revenue"]
    remaining = lookup(history.select(*columns), replaced, ["invoice_no"], "anti")
    totals = compute_daily_revenue(
        remaining.union(filter_valid_sales(get_current_lines(updates)).select(*columns))
    )
    return sales.sparkSession.createDataFrame(touched, dates.schema).join(
        totals, "full_date", "left"
    )


def compare_daily_revenue(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each date's revenue before and after, and whether it was added, removed, changed or same."""
    status = """
        CASE WHEN previous_revenue IS NULL THEN 'added'
             WHEN daily_revenue IS NULL THEN 'removed'
             WHEN previous_revenue = daily_revenue THEN 'same'
             ELSE 'changed' END AS status"""
    previous = before.selectExpr("full_date", "daily_revenue AS previous_revenue")
    return previous.join(after, "full_date", "full").selectExpr(
        "full_date", "previous_revenue", "daily_revenue", status
    )


def route_lines(updates: DataFrame, on_time_hours: int = ON_TIME_HOURS) -> DataFrame:
    """Add each line's ``route`` (``on_time``, ``late`` or ``rejected``) and its ``days_late``."""
    overdue = expr(f"received_at > invoice_date + INTERVAL {on_time_hours} HOURS")
    route = when(is_sale(), when(overdue, "late").otherwise("on_time")).otherwise(
        "rejected"
    )
    days_late = expr(
        "if(route = 'late', datediff(date(received_at), date(invoice_date)), NULL)"
    )
    return updates.withColumn("route", route).withColumn("days_late", days_late)
