"""Streaming jobs that route update feed lines and track each invoice's current version.

A line may be redelivered at any later time, so deduplication state is kept without a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, max_by, when

from tillhouse.operators.cleaning import is_sale, line_revenue
from tillhouse.operators.updates import ON_TIME_HOURS, route_lines
from tillhouse.sources.store import Transaction, TableStore
from tillhouse.streaming.sink import StreamJob
from tillhouse.streaming.tables import GrowingTable, UpsertTable

ROUTED_LINES = GrowingTable("routed_lines", partitioned_by="route")
INVOICE_VERSIONS = UpsertTable(
    "invoice_versions", ["invoice_no", "received_at"], looked_up_by="invoice_no"
)
INVOICES = UpsertTable("invoices", ["invoice_no"])


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate the update feed by ``line_id`` to drop redelivered lines."""
    return updates.dropDuplicates(["line_id"])


def route_updates(
    updates: DataFrame, store: TableStore, on_time_hours: int = ON_TIME_HOURS
) -> StreamJob:
    """Write each feed line to ``ROUTED_LINES`` exactly once, partitioned by route."""
    routed = route_lines(deduplicate_updates(updates), on_time_hours)
    return StreamJob(routed, store, ROUTED_LINES.append, "append")


def track_invoices(updates: DataFrame, store: TableStore) -> StreamJob:
    """Maintain the latest version of every invoice in ``INVOICES``.

    Totals are stored per version, since a version's lines may span several batches and versions
    may arrive out of order.
    """

    def upsert_invoices(change: Transaction, updated_versions: DataFrame) -> None:
        affected_invoices = (
            INVOICE_VERSIONS.upsert(change, updated_versions)
            .select("invoice_no")
            .distinct()
        )
        invoices = (
            INVOICE_VERSIONS.read(change, among=affected_invoices)
            .groupBy("invoice_no")
            .agg(
                F.max("received_at").alias("received_at"),
                count("*").cast("int").alias("versions"),
                max_by("line_count", "received_at").alias("line_count"),
                max_by("revenue", "received_at").alias("revenue"),
            )
        )
        INVOICES.upsert(change, invoices)

    versions = (
        deduplicate_updates(updates.filter("invoice_no IS NOT NULL"))
        .groupBy(*INVOICE_VERSIONS.key)
        .agg(
            count_if(is_sale()).alias("line_count"),
            F.sum(when(is_sale(), line_revenue()).otherwise(0)).alias("revenue"),
        )
    )
    return StreamJob(versions, store, upsert_invoices, "update")
