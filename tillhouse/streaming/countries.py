"""Revenue and order counts per country, maintained incrementally from the update feed.

A batch can replace invoices. It can also reassign a new customer to another country, if it contains
a line received earlier than any seen for that customer so far. Rather than rebuilding the report,
each batch subtracts the affected invoices' previous totals and adds their updated totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, negative, when

from tillhouse.cluster.concurrency import run_concurrently
from tillhouse.cluster.distribution import lookup
from tillhouse.cluster.scratch import scratch_scope, stage
from tillhouse.operators.cleaning import is_sale, line_revenue
from tillhouse.operators.star import CUSTOMER, get_first_seen_members
from tillhouse.operators.updates import drop_superseded, extract_feed_sales
from tillhouse.sources.store import Transaction, Snapshot, TableStore
from tillhouse.streaming.invoices import deduplicate_updates
from tillhouse.streaming.sink import StreamJob
from tillhouse.streaming.tables import GrowingTable, UpsertTable

COUNTRY_REVENUE = "revenue_by_country"
# Revenue per invoice, version and customer. Historical rows have a null received_at.
ORDERS = GrowingTable("orders", looked_up_by="invoice_no")
# Each customer's country, and the src_order of the feed line it came from (null for historical customers).
CUSTOMER_COUNTRIES = UpsertTable(
    "customer_countries", ["customer_id"], looked_up_by="customer_id"
)

# Lines without an invoice number are never replaced, and only change country when their customer does.
_ENTITY_KEY_EXPR = (
    "coalesce('invoice ' || invoice_no, 'customer ' || customer_id) AS subject"
)


def track_country_revenue(
    history: DataFrame, updates: DataFrame, store: TableStore
) -> StreamJob:
    """Maintain ``COUNTRY_REVENUE``, initializing it from the clean sales in ``history`` on the first run."""
    if COUNTRY_REVENUE not in store:
        with scratch_scope(), store.change() as change:
            _initialize_from_history(change, history)
    return StreamJob(deduplicate_updates(updates), store, _apply_updates, "append")


def get_current_country_revenue(snapshot: Snapshot) -> DataFrame:
    """Return the revenue and order count of each country that still has sales."""
    return snapshot.read(COUNTRY_REVENUE).select("country", "revenue", "orders")


def _initialize_from_history(change: Transaction, history: DataFrame) -> None:
    history_lines = history.withColumn("received_at", lit(None).cast("timestamp_ntz"))
    null_src_order = lit(None).cast(
        "struct<received_at: timestamp_ntz, line_id: bigint>"
    )
    orders, customer_countries = run_concurrently(
        change.spark,
        lambda: ORDERS.start_from(change, _aggregate_orders(history_lines)),
        lambda: CUSTOMER_COUNTRIES.upsert(
            change,
            get_first_seen_members(history, CUSTOMER).withColumn(
                "src_order", null_src_order
            ),
        ),
    )
    change.replace(COUNTRY_REVENUE, _aggregate_by_country(orders, customer_countries))


def _apply_updates(change: Transaction, batch: DataFrame) -> None:
    lines = stage(batch, change.spark)
    new_orders, updated_customers = run_concurrently(
        change.spark,
        lambda: ORDERS.append(change, _aggregate_orders(lines)),
        lambda: _upsert_customer_countries(change, lines),
    )
    affected_orders = new_orders
    if not updated_customers.isEmpty():
        # Orders are bucketed by invoice, so only this rare lookup by customer needs a full scan.
        reassigned_orders = lookup(
            ORDERS.read(change.before),
            updated_customers.select("customer_id"),
            ["customer_id"],
            "semi",
        )
        affected_orders = new_orders.union(stage(reassigned_orders))
    candidate_orders = ORDERS.near(change.before, affected_orders)
    affected_keys = affected_orders.selectExpr(_ENTITY_KEY_EXPR).distinct()
    orders_before = stage(
        lookup(
            candidate_orders.selectExpr("*", _ENTITY_KEY_EXPR),
            affected_keys,
            ["subject"],
            "semi",
        ).drop("subject")
    )

    orders_after = orders_before.union(new_orders)
    customer_ids = orders_after.select("customer_id").distinct()
    old_totals = _aggregate_by_country(
        drop_superseded(orders_before),
        CUSTOMER_COUNTRIES.read(change.before, among=customer_ids),
    )
    new_totals = _aggregate_by_country(
        drop_superseded(orders_after),
        CUSTOMER_COUNTRIES.read(change, among=customer_ids),
    )
    metric_columns = new_totals.columns[1:]
    report = (
        change.read(COUNTRY_REVENUE)
        .union(new_totals)
        .union(old_totals.select("country", *map(negative, metric_columns)))
        .groupBy("country")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )
    change.replace(COUNTRY_REVENUE, report.filter("sale_lines > 0"))


def _aggregate_orders(lines: DataFrame) -> DataFrame:
    """Aggregate lines into orders. Non-sale lines get a null customer, so their version still counts."""
    customer_id = when(is_sale(), col("customer_id")).alias("customer_id")
    return lines.groupBy("invoice_no", "received_at", customer_id).agg(
        F.sum(line_revenue()).alias("revenue"), count("*").alias("lines")
    )


def _upsert_customer_countries(change: Transaction, lines: DataFrame) -> DataFrame:
    """Upsert new customers and existing ones with an earlier first line; return only the latter."""
    incoming = get_first_seen_members(extract_feed_sales(lines), CUSTOMER)
    existing = CUSTOMER_COUNTRIES.read(
        change, among=lines.select("customer_id").distinct()
    ).selectExpr("customer_id", "src_order AS known_order", "true AS known")
    upserts = incoming.join(existing, "customer_id", "left").filter(
        "known IS NULL OR src_order < known_order"
    )
    return CUSTOMER_COUNTRIES.upsert(change, upserts.select(*incoming.columns)).join(
        existing, "customer_id", "semi"
    )


def _aggregate_by_country(
    orders: DataFrame, customer_countries: DataFrame
) -> DataFrame:
    sales = orders.filter("customer_id IS NOT NULL")
    return (
        lookup(sales, customer_countries.drop("src_order"), ["customer_id"])
        .groupBy("country")
        .agg(
            F.sum("revenue").alias("revenue"),
            count_distinct("invoice_no").alias("orders"),
            F.sum("lines").alias("sale_lines"),
        )
    )
