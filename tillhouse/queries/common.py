"""Shared query helpers for reading inputs, resolving output directories and casting results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cluster.scratch import new_scratch_folder
from tillhouse.operators.cleaning import filter_valid_sales
from tillhouse.operators.sales import LineSales
from tillhouse.sources.archive import restore_files
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_table


def read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice lines and filter them to valid sales."""
    return filter_valid_sales(read_table(spark, data_dir, "invoice_lines"))


def read_sales(spark: SparkSession, data_dir: str) -> LineSales:
    """Read valid sales as ``LineSales`` for reporting and mining."""
    return LineSales(read_clean_lines(spark, data_dir))


def read_segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest segment label assigned to each customer."""
    return read_table(spark, data_dir, "segment_labels")


def extract_csv_exports(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived CSV exports to a directory and return its path."""
    return restore_files(read_table(spark, data_dir, "export_files"))


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch directory on shared cluster storage."""
    return output_dir or new_scratch_folder(spark, "output")


def open_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    """Open the table store in the output directory."""
    return TableStore(spark, resolve_output_folder(spark, output_dir))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double."""
    return df.selectExpr(
        *(
            (
                f"double(`{name}`) AS `{name}`"
                if dtype.startswith("decimal")
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )
