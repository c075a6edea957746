"""Load a second sales channel, delivered as CSV files, into the stored star schema.

The ``channel_files`` table tracks every file seen since the star schema was loaded. It is updated in the
same transaction as the facts and dimensions, so retries and accidental redeliveries are idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, sha2

from tillhouse.cluster.concurrency import run_concurrently
from tillhouse.cluster.distribution import even_lookup, lookup
from tillhouse.cluster.grouping import aggregate_high_cardinality
from tillhouse.cluster.scratch import scratch_scope, stage
from tillhouse.operators import star
from tillhouse.operators.cleaning import clean_records
from tillhouse.operators.star import (
    CUSTOMER,
    DIM_DATE,
    FACT_TABLE,
    KEY_COUNTS,
    LINE_COUNT,
    PRODUCT,
    Dimension,
    Aggregate,
)
from tillhouse.plans.warehouse import (
    CHANNEL_FILES,
    CHANNEL_FILES_SCHEMA,
    union_key_counts,
    write_facts,
)
from tillhouse.sources import sales_csv
from tillhouse.sources.archive import log_file_warnings
from tillhouse.sources.sales_csv import CsvFormat
from tillhouse.sources.store import Transaction, Snapshot, TableStore

HISTORY, EXPORT = "history", "export"

_IS_EXPORT = f"channel <=> '{EXPORT}'"
_PURCHASE_TOTALS = (
    Aggregate("history_lines", "sum", f"if({_IS_EXPORT}, 0, 1)"),
    Aggregate("history_revenue", "sum", f"if({_IS_EXPORT}, 0, line_revenue)"),
    Aggregate("export_lines", "sum", f"if({_IS_EXPORT}, 1, 0)"),
    Aggregate("export_revenue", "sum", f"if({_IS_EXPORT}, line_revenue, 0)"),
)
_LAST_PURCHASE = Aggregate("last_purchase", "max", "full_date")


def add_exports(
    store: TableStore, archive: DataFrame, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Append sales from ``archive``, a table of CSV files with a unique ``file_name`` and their ``content``.

    Files are deduplicated by content hash, keeping the earliest delivery and breaking ties by the lowest
    file name. New dates, customers and products are added to the dimensions; existing members keep their
    keys and attributes. Existing fact rows are not read or rewritten.

    Returns the newly seen files, with ``duplicate_of`` set for duplicates and ``missing_columns``
    for the rest. Skipped files are also logged.
    """
    with scratch_scope(), store.change() as change:
        if CHANNEL_FILES not in change:
            change.clear(CHANNEL_FILES, CHANNEL_FILES_SCHEMA)
        new_files = stage(_find_new_files(archive, change.read(CHANNEL_FILES)))
        unique_files = new_files.filter("duplicate_of IS NULL").select("file_name")
        csv = sales_csv.from_archive(
            even_lookup(archive, unique_files, ["file_name"], "semi"), csv_format
        )
        headers = csv.files().select("file_name", "missing_columns")
        sales = clean_records(csv.records(), csv_format.time_layouts)
        _, recorded_files = run_concurrently(
            store.spark,
            lambda: _append_sales(
                change, stage(sales.drop("file_name", "record_no", "invoice_date"))
            ),
            lambda: change.append(
                CHANNEL_FILES,
                even_lookup(new_files, stage(headers), ["file_name"], "left"),
            ),
        )
    log_file_warnings(
        recorded_files.filter("duplicate_of IS NOT NULL"), "skipped as sent twice"
    )
    log_file_warnings(
        recorded_files.filter("size(missing_columns) > 0"),
        sales_csv.MISSING_COLUMN_MESSAGE,
    )
    return recorded_files.drop("digest")


def summarize_purchases_by_channel(tables: Snapshot) -> DataFrame:
    """Return each customer's line count and revenue per channel, plus overall ``products`` and ``last_purchase``.

    Fact rows stored without a channel are attributed to the history channel.
    """
    facts = tables.read(FACT_TABLE)
    totals = (*_PURCHASE_TOTALS, _LAST_PURCHASE)
    if "channel" not in facts.columns:
        facts = facts.withColumn("channel", lit(HISTORY))
    by_product = aggregate_high_cardinality(
        facts, ["customer_key", "product_key"], *map(Aggregate.of_lines, totals)
    )
    by_customer = by_product.groupBy("customer_key").agg(
        *map(Aggregate.of_parts, _PURCHASE_TOTALS),
        count("*").alias("products"),
        _LAST_PURCHASE.of_parts(),
    )
    enriched = even_lookup(by_customer, tables.read(CUSTOMER.table), ["customer_key"])
    return enriched.select(
        "customer_id", "customer_key", "country", *by_customer.columns[1:]
    )


def _find_new_files(archive: DataFrame, known_files: DataFrame) -> DataFrame:
    """Return ``file_name``, ``digest`` and ``duplicate_of`` for files that are not in ``known_files``."""
    key_columns = ["file_name", "digest"]
    incoming = stage(archive.select("file_name", sha2("content", 512).alias("digest")))
    loaded = known_files.filter("duplicate_of IS NULL").selectExpr(
        *key_columns, "0 AS turn"
    )
    originals = (
        loaded.union(incoming.selectExpr(*key_columns, "1 AS turn"))
        .groupBy("digest")
        .agg(
            expr("min(struct(turn, file_name)).file_name AS original"),
            count("*").alias("copies"),
        )
    )
    new_files = even_lookup(
        incoming, known_files.select(*key_columns), key_columns, "anti"
    )
    return lookup(new_files, originals, ["digest"], counts="copies").selectExpr(
        *key_columns, "nullif(original, file_name) AS duplicate_of"
    )


def _append_sales(change: Transaction, sales: DataFrame) -> None:
    if sales.isEmpty():
        return
    dimensions = run_concurrently(
        change.spark,
        partial(_append_new_dates, change, sales),
        partial(_append_new_members, change, sales, CUSTOMER),
        partial(_append_new_members, change, sales, PRODUCT),
    )
    counts = (
        change.read(KEY_COUNTS)
        .union(union_key_counts(dimensions))
        .groupBy("key_column", "key")
    )
    run_concurrently(
        change.spark,
        partial(
            write_facts,
            change,
            sales,
            *dimensions[1:],
            EXPORT,
            change.folders(FACT_TABLE),
        ),
        partial(change.replace, KEY_COUNTS, counts.agg(LINE_COUNT.of_parts())),
    )


def _append_new_dates(change: Transaction, sales: DataFrame) -> DataFrame:
    """Append new dates to the date dimension and return all dates in ``sales`` with their ``line_count``."""
    dates = stage(star.build_date_dimension(sales, counted=True))
    change.append(
        DIM_DATE,
        dates.drop(LINE_COUNT.name).join(change.read(DIM_DATE), "date_key", "anti"),
    )
    return dates


def _append_new_members(
    change: Transaction, sales: DataFrame, dimension: Dimension
) -> DataFrame:
    """Append new dimension members and return the keys and ``line_count`` of every member in ``sales``."""
    key = dimension.natural_key
    change.append(
        dimension.table,
        star.build_member_dimension(sales, dimension, change.read(dimension.table)),
    )
    counts = (
        sales.groupBy(key)
        .agg(LINE_COUNT.of_lines())
        .withColumn(key, col(key).cast("string"))
    )
    return stage(
        even_lookup(
            counts, change.read(dimension.table).drop(dimension.attribute), [key]
        )
    )
