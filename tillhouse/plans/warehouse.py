"""Load and read the warehouse star schema."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillhouse.cluster.concurrency import run_concurrently
from tillhouse.cluster.scratch import scratch_scope, stage
from tillhouse.functions.calendar import date_from_key
from tillhouse.operators import reports, star
from tillhouse.operators.cleaning import LINE_COLUMNS, clean_records
from tillhouse.operators.sales import StarSales
from tillhouse.operators.star import (
    CUSTOMER,
    FACT_TABLE,
    KEY_COUNTS,
    KEYS,
    PRODUCT,
    STAR_TABLES,
)
from tillhouse.sources import sales_csv
from tillhouse.sources.archive import log_file_warnings
from tillhouse.sources.sales_csv import REJECTED_FILES, CsvFormat
from tillhouse.sources.store import Transaction, Snapshot, TableStore

FLAT_SALES = "flat_sales"
QUARANTINE = "quarantined_lines"
SALES_LINES = "delivered_sales"
#: Tracks files ingested into the star schema since the last full load.
CHANNEL_FILES = "channel_files"
CHANNEL_FILES_SCHEMA = "file_name string, digest string, duplicate_of string, missing_columns array<string>"


def write_star(
    change: Transaction, sales: DataFrame, channel: str | None = None
) -> None:
    """Overwrite the four star schema tables and their key counts, and clear the log of ingested files."""
    if CHANNEL_FILES in change:
        change.clear(CHANNEL_FILES, CHANNEL_FILES_SCHEMA)
    dimensions = run_concurrently(
        change.spark,
        lambda: stage(star.build_date_dimension(sales, counted=True)),
        lambda: stage(star.build_member_dimension(sales, CUSTOMER, counted=True)),
        lambda: stage(star.build_member_dimension(sales, PRODUCT, counted=True)),
    )
    run_concurrently(
        change.spark,
        partial(write_facts, change, sales, *dimensions[1:], channel),
        partial(change.replace, KEY_COUNTS, union_key_counts(dimensions)),
        *(
            partial(change.replace, name, dimension.drop("line_count"))
            for name, dimension in zip(STAR_TABLES, dimensions)
        ),
    )


def write_facts(
    change: Transaction,
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    channel: str | None = None,
    kept: Sequence[str] = (),
) -> None:
    """Write sales to the fact table, partitioned by month and tagged with ``channel`` if given.

    Existing data is replaced, except for the folders listed in ``kept``.
    """
    # Storing the date in sorted files lets date filters skip non-matching row groups.
    facts = star.fact_table(sales, customers, products).withColumn(
        "full_date", date_from_key("date_key")
    )
    if channel is not None:
        facts = facts.withColumn("channel", lit(channel))
    change.write(
        FACT_TABLE,
        facts,
        list(kept),
        partition_by=expr("date_key div 100"),
        sort_by=["date_key"],
    )


def union_key_counts(dimensions: Sequence[DataFrame]) -> DataFrame:
    """Return ``line_count`` per ``key_column`` and ``key`` from the date, customer and product dimensions."""
    counts = (
        dimension.select(
            lit(key).alias("key_column"),
            col(key).cast("bigint").alias("key"),
            "line_count",
        )
        for key, dimension in zip(KEYS, dimensions)
    )
    return reduce(DataFrame.union, counts)


def store_star(store: TableStore, sales: DataFrame, channel: str | None = None) -> None:
    """Atomically rebuild all four star schema tables from cleaned sales."""
    with scratch_scope(), store.change() as txn:
        write_star(txn, sales, channel)


def load_warehouse(
    store: TableStore, csv_folder: str, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Overwrite the star schema with sales from a folder of CSV files and return load statistics.

    Files missing a required column are logged and recorded in the ``rejected_files`` table.
    """
    with scratch_scope(), store.change() as txn:
        csv_source = sales_csv.from_folder(store.spark, csv_folder, csv_format)

        def load_sales() -> None:
            sales = clean_records(csv_source.records(), csv_format.time_layouts)
            write_star(txn, stage(sales.drop("file_name", "record_no", "invoice_date")))

        _, rejected_files = run_concurrently(
            store.spark,
            load_sales,
            lambda: txn.replace(REJECTED_FILES, csv_source.rejected_files()),
        )
    log_file_warnings(rejected_files, sales_csv.MISSING_COLUMN_MESSAGE)
    return reports.load_stats(read_star_sales(store))


def load_sales_lines(
    store: TableStore, csv_folder: str, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Overwrite the flat ``delivered_sales`` table with typed sales from a folder of CSV files.

    Each row retains ``file_name``, ``record_no`` and, if present in the header mapping, ``row_no``.
    Files missing a mapped column are logged and recorded in the ``rejected_files`` table.
    """
    with scratch_scope(), store.change() as txn:
        csv_source = sales_csv.from_folder(store.spark, csv_folder, csv_format)
        sales = (
            clean_records(csv_source.records(), csv_format.time_layouts)
            .withColumn("customer_id", col("customer_id").cast("string"))
            .select("src_order.*", *LINE_COLUMNS, "line_revenue")
        )
        loaded_sales, rejected_files = run_concurrently(
            store.spark,
            partial(txn.replace, SALES_LINES, sales),
            partial(txn.replace, REJECTED_FILES, csv_source.rejected_files()),
        )
    log_file_warnings(rejected_files, sales_csv.MISSING_COLUMN_MESSAGE)
    return loaded_sales


def read_facts(snapshot: Snapshot) -> DataFrame:
    """Read the fact table, dropping the ``full_date`` column stored for predicate pushdown."""
    return snapshot.read(FACT_TABLE).drop("full_date")


def read_star_sales(
    snapshot: Snapshot, first: date = date.min, last: date = date.max
) -> StarSales:
    """Read the star schema for reporting and mining.

    ``first`` and ``last`` are optional inclusive date bounds. Month partitions outside them are pruned.
    """
    if (first, last) == (date.min, date.max):
        facts = snapshot.read(FACT_TABLE)
    else:
        first_month, last_month = (100 * day.year + day.month for day in (first, last))
        months = [
            month
            for month in snapshot.partitions(FACT_TABLE)
            if first_month <= int(month) <= last_month
        ]
        facts = snapshot.read(FACT_TABLE, months).filter(
            col("full_date").between(first, last)
        )
    return StarSales(
        facts,
        snapshot.read(CUSTOMER.table),
        snapshot.read(PRODUCT.table),
        _read_key_counts(snapshot),
    )


def read_flat_sales(snapshot: Snapshot) -> DataFrame:
    """Return denormalized sales by joining the fact table to all dimensions."""
    dimensions = [snapshot.read(name) for name in STAR_TABLES if name != FACT_TABLE]
    return star.star_join(
        read_facts(snapshot), dimensions, _read_key_counts(snapshot)
    ).drop(*KEYS)


def _read_key_counts(snapshot: Snapshot) -> dict[str, DataFrame]:
    counts = snapshot.read(KEY_COUNTS)
    return {
        key: counts.filter(col("key_column") == key).drop("key_column") for key in KEYS
    }


def register_warehouse_views(snapshot: Snapshot) -> None:
    """Register each stored table as a temporary view with the same name.

    Raises ``MissingTableError`` if no star schema load has completed.
    """
    views = {
        name: snapshot.read(name)
        for name in dict.fromkeys([*STAR_TABLES, *snapshot.names()])
    }
    for name, table in (views | {FACT_TABLE: read_facts(snapshot)}).items():
        table.createOrReplaceTempView(name)


def run_sql(snapshot: Snapshot, sql: str) -> DataFrame:
    """Run a SQL query against the stored tables.

    The query may also use the ``flat_sales`` view, whose dimension joins split hot keys to reduce skew.
    """
    register_warehouse_views(snapshot)
    if FLAT_SALES in sql.lower():
        read_flat_sales(snapshot).createOrReplaceTempView(FLAT_SALES)
    return snapshot.spark.sql(sql)
