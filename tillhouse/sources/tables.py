"""Input table schemas and readers. Each table is a Parquet file or folder named ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

_BATCH_BYTES_PER_CORE = 512 * 2**20
_LINE_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, "
    "invoice_date timestamp_ntz, unit_price decimal(18,4), customer_id bigint, country string"
)

SCHEMAS = {
    # Typed but uncleaned invoice lines; src_order is their unique position in the source.
    "invoice_lines": f"src_order bigint, {_LINE_SCHEMA}",
    # New and corrected invoices, each sent in full; rows with the same line_id are duplicates.
    "invoice_updates": f"line_id bigint, received_at timestamp_ntz, {_LINE_SCHEMA}",
    # Raw bytes of the delivered CSV files.
    "export_files": "file_name string, content binary",
    # Published JSON files of association rules.
    "rule_files": "file_name string, content string",
    # The latest segment assigned to each customer.
    "segment_labels": "customer_id bigint, segment_label string",
    # Raw input from the customer search box.
    "customer_lookups": "request_id bigint, requested_at timestamp_ntz, typed_id string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader that also picks up copied files with old modification times.

    Without ``files_per_batch``, a backlog is batched by size, so an interruption loses little work.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its fixed schema."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that reading it needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
