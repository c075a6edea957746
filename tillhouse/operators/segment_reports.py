"""Segment-level and customer-level reports.

``segments`` has one row per segmented ``customer_id`` with its RFM metrics and ``segment_label``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, least, lit

from tillhouse.cluster.distribution import lookup
from tillhouse.functions.calendar import month_start, period_label
from tillhouse.functions.exact import ratio, rounded_ratio, to_wide_decimal
from tillhouse.functions.parsing import strip_space
from tillhouse.operators.reports import count_orders, sum_revenue
from tillhouse.operators.rfm import METRICS
from tillhouse.operators.sales import Sales
from tillhouse.operators.segments import build_segment_aggregates

# Scatter plot point weights scale with purchase frequency, which is capped at this value.
_FREQUENCY_WEIGHT_CAP = 100


def segment_summary(segments: DataFrame) -> DataFrame:
    """Return customer count, mean RFM metrics and total spend per segment, by descending total spend."""
    profiles = segments.groupBy("segment_label").agg(
        *build_segment_aggregates(), F.sum("monetary").alias("total_monetary")
    )
    return profiles.orderBy(desc("total_monetary"), "segment_label")


def compute_segment_distribution(segments: DataFrame) -> DataFrame:
    """Return the customer share and mean RFM metrics per segment, by descending mean spend."""
    total_customers = F.sum("customers").over(Window.partitionBy())
    return (
        segments.groupBy("segment_label")
        .agg(*build_segment_aggregates())
        .select(
            "segment_label",
            "customers",
            rounded_ratio(to_wide_decimal("customers") * 100, total_customers, 1).alias(
                "pct_customers"
            ),
            col("avg_monetary").alias("avg_revenue"),
            "avg_frequency",
            "avg_recency",
        )
        .orderBy(desc("avg_revenue"), "segment_label")
    )


def build_scatter_points(segments: DataFrame) -> DataFrame:
    """Return one weighted point per customer for the recency vs. spend scatter plot."""
    weight = least("frequency", lit(_FREQUENCY_WEIGHT_CAP)).cast("int") * 2
    return segments.select(
        "customer_id", *METRICS, "segment_label", weight.alias("weight")
    )


def get_customer_details(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each customer's country, RFM metrics and segment. Metrics and segment are null if unsegmented."""
    return customers.select("customer_id", "country").join(
        segments.select("customer_id", *METRICS, "segment_label"), "customer_id", "left"
    )


def customer_detail(
    customers: DataFrame, segments: DataFrame, customer_id: str
) -> DataFrame:
    """Return one customer's details, or an empty DataFrame if the ID is unknown."""
    return get_customer_details(
        customers.filter(col("customer_id") == customer_id), segments
    )


def resolve_customer_lookups(requests: DataFrame, details: DataFrame) -> DataFrame:
    """Return customer details for each request whose trimmed ``typed_id`` exactly matches a customer ID."""
    requested_ids = requests.select(
        "request_id", strip_space("typed_id").alias("customer_id")
    )
    return lookup(requested_ids, details, ["customer_id"])


def compute_segment_monthly_revenue(sales: Sales, labels: DataFrame) -> DataFrame:
    """Return revenue, orders and active customers per month and segment. Unlabelled customers form one group."""
    month = month_start("full_date").alias("month")
    invoices = sales.lines.groupBy("customer_key", month, "invoice_no").agg(
        F.sum("line_revenue").alias("line_revenue")
    )
    customer_labels = labels.select(col("customer_id").cast("string"), "segment_label")
    monthly_totals = (
        lookup(
            sales.with_customer(invoices, "customer_id"),
            customer_labels,
            ["customer_id"],
            "left",
        )
        .groupBy("month", "segment_label")
        .agg(
            sum_revenue(),
            count_orders(),
            count_distinct("customer_key").alias("customers"),
        )
    )
    share = ratio("revenue", F.sum("revenue").over(Window.partitionBy("month")))
    return monthly_totals.select(
        period_label("month").alias("period"),
        *monthly_totals.columns[1:],
        share.alias("revenue_share"),
    )
