"""Reading, cleaning and auditing the raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators import cleaning, quality, returns
from tillhouse.plans import warehouse
from tillhouse.queries.common import (
    cast_decimals_to_double,
    read_clean_lines,
    extract_csv_exports,
    open_store,
)
from tillhouse.sources import sales_csv
from tillhouse.sources.archive import log_file_warnings
from tillhouse.sources.sales_csv import CsvFormat
from tillhouse.sources.tables import read_table


def _read_archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_csv.from_archive(read_table(spark, data_dir, "export_files")).records()


def read_sales_csv(
    spark: SparkSession,
    data_dir: str,
    csv_format: CsvFormat = CsvFormat(),
    output_dir: str | None = None,
) -> DataFrame:
    """Read the CSV exports into string columns with normalized names, numbering records in file order.

    Files missing a required column are logged and recorded in the ``rejected_files`` table.
    """
    csv_source = sales_csv.from_folder(
        spark, extract_csv_exports(spark, data_dir), csv_format
    )
    rejected_files = open_store(spark, output_dir).replace(
        sales_csv.REJECTED_FILES, csv_source.rejected_files()
    )
    log_file_warnings(rejected_files, sales_csv.MISSING_COLUMN_MESSAGE)
    return csv_source.records()


def clean_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV records into typed sales lines, dropping returns and incomplete or malformed records."""
    sales = cleaning.clean_records(_read_archived_records(spark, data_dir))
    return sales.withColumn("customer_id", col("customer_id").cast("string")).select(
        "file_name", "record_no", *cleaning.LINE_COLUMNS, "line_revenue"
    )


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected CSV records with their raw fields and return the rejection reasons."""
    rejected_records = cleaning.get_rejected_records(
        _read_archived_records(spark, data_dir)
    )
    quarantined_records = open_store(spark, output_dir).replace(
        warehouse.QUARANTINE, rejected_records
    )
    return quarantined_records.select(
        "file_name", "record_no", "failed_column", "reason", "raw_value"
    )


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each CSV file for required columns, valid record count and duplicate delivery."""
    return quality.audit_files(read_table(spark, data_dir, "export_files"))


def load_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the star schema tables with sales from the CSV exports and return a load summary."""
    store = open_store(spark, output_dir)
    return cast_decimals_to_double(
        warehouse.load_warehouse(store, extract_csv_exports(spark, data_dir))
    )


def filter_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter typed invoice lines to valid sales, adding line revenue and casting the customer ID to string."""
    sales = read_clean_lines(spark, data_dir).drop("full_date")
    return sales.withColumn("customer_id", col("customer_id").cast("string"))


def cleaning_loss_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly line count and amount that each cleaning rule excludes from the warehouse."""
    return cast_decimals_to_double(
        quality.summarize_cleaning_loss_by_month(
            read_table(spark, data_dir, "invoice_lines")
        )
    )


def repeated_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate sales lines retained by the load and the extra revenue they add."""
    return cast_decimals_to_double(
        quality.find_duplicate_sales(read_clean_lines(spark, data_dir))
    )


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return dropped by the load to its original sale and compute the credited revenue."""
    return cast_decimals_to_double(
        returns.match_returns(read_table(spark, data_dir, "invoice_lines"))
    )
