"""Streaming ingestion of CSV exports from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tillhouse.cluster.concurrency import run_concurrently
from tillhouse.operators.cleaning import clean_records
from tillhouse.operators.reports import sum_revenue
from tillhouse.operators.sales import LineSales
from tillhouse.sources import sales_csv
from tillhouse.sources.archive import SourceFolder, log_file_warnings
from tillhouse.sources.sales_csv import CsvFormat
from tillhouse.sources.store import Transaction, Snapshot, TableStore
from tillhouse.sources.tables import create_local_dataframe
from tillhouse.streaming.sink import StreamJob
from tillhouse.streaming.tables import GrowingTable

CLEAN_LINES = GrowingTable("clean_lines")
REJECTED_FILES = GrowingTable(sales_csv.REJECTED_FILES)
HIDDEN_FILES = GrowingTable("loaded_hidden_files")


def ingest_new_files(
    folder: str,
    store: TableStore,
    csv_format: CsvFormat = CsvFormat(),
    files_per_batch: int | None = None,
) -> StreamJob:
    """Append the sales from each new file to ``CLEAN_LINES``, once per file name.

    Files must be delivered atomically. A file missing a required column is skipped and, unless empty,
    logged and recorded in ``REJECTED_FILES``. Spark's file source ignores names that start with
    ``_`` or ``.``, so those files are loaded with the next batch, or at the end of ``catch_up``.
    """
    spark = store.spark

    def list_pending_hidden_files(
        snapshot: Snapshot, source: SourceFolder
    ) -> list[str]:
        if not source.hidden or HIDDEN_FILES.name not in snapshot:
            return source.hidden
        return sorted(
            set(source.hidden)
            - {name for (name,) in HIDDEN_FILES.read(snapshot).collect()}
        )

    def load_batch(change: Transaction, raw_lines: DataFrame) -> None:
        source = SourceFolder(spark, folder)
        if hidden_files := list_pending_hidden_files(change, source):
            raw_lines = raw_lines.union(
                sales_csv.read_text(spark, [source.reveal(hidden_files)])
            )
            HIDDEN_FILES.append(
                change,
                create_local_dataframe(
                    spark, [[name] for name in hidden_files], "file_name string"
                ),
            )
        csv = sales_csv.from_text(raw_lines, source, csv_format)
        sales = clean_records(csv.records(), csv_format.time_layouts)
        _, rejected_files = run_concurrently(
            spark,
            lambda: CLEAN_LINES.append(change, sales.drop("src_order")),
            lambda: REJECTED_FILES.append(change, csv.rejected_files()),
        )
        log_file_warnings(rejected_files, sales_csv.MISSING_COLUMN_MESSAGE)

    text_stream = sales_csv.stream_text(spark, folder, files_per_batch)
    return StreamJob(
        text_stream,
        store,
        load_batch,
        "append",
        lambda: bool(list_pending_hidden_files(store, SourceFolder(spark, folder))),
    )


def get_loaded_sales(snapshot: Snapshot) -> LineSales:
    """Return the sales loaded so far, for use in any report or mining job."""
    return LineSales(
        CLEAN_LINES.read(snapshot).withColumn(
            "src_order", struct("file_name", "record_no")
        )
    )


def summarize_loaded_files(snapshot: Snapshot) -> DataFrame:
    """Return the stored line count, revenue and date range for each loaded file."""
    return (
        CLEAN_LINES.read(snapshot)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            sum_revenue(),
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
        )
    )
