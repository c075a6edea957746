"""Read CSV exports of invoice lines, resolving columns from each file's own header.

Spark's CSV reader applies one column order to a whole folder and cannot number the records.
Exports reorder, pad, add and omit columns, and record order determines first-seen values.
The files are therefore read as text lines and split into fields with built-in functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    decode,
    expr,
    first,
    get,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    posexplode,
    split,
    transform,
    trim,
    when,
)

from tillhouse.cluster import files, grouping
from tillhouse.cluster.distribution import (
    with_column_evaluated_once,
    lookup,
    rebalance_scan,
)
from tillhouse.cluster.scratch import stage
from tillhouse.functions.literals import is_one_of, text_array
from tillhouse.functions.parsing import (
    ISO,
    MONTH_FIRST,
    TimeLayout,
    split_csv_fields,
    strip_space,
)
from tillhouse.sources.archive import COMPRESSION_SUFFIX_PATTERN, SourceFolder
from tillhouse.sources.multiline import (
    IS_BLANK,
    close_unterminated_quote,
    split_records,
    assemble_records,
)
from tillhouse.sources.tables import create_file_stream_reader

# Default mapping from CSV header names to column names.
HEADER_COLUMNS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

# Null markers written by spreadsheets and pandas.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

REJECTED_FILES = "rejected_files"
MISSING_COLUMN_MESSAGE = "skipped for lack of a required column"
_CHUNK_LINES = 500
_BYTE_ORDER_MARK = "X'EFBBBF'"


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options for a sales channel's exports.

    Supported encodings are ISO-8859-1, UTF-8 and US-ASCII. A byte order mark (BOM) is stripped only for
    UTF-8. Otherwise its three bytes remain in the first header name, indicating an encoding mismatch.

    With ``multiline``, quoted values may contain line breaks. The lines of such records are shuffled,
    and an unterminated quote corrupts the following lines as well as its own.
    """

    encoding: str = "ISO-8859-1"
    header_columns: Mapping[str, str] = field(default_factory=HEADER_COLUMNS.copy)
    missing_tokens: Sequence[str] = MISSING_TOKENS
    time_layouts: Sequence[TimeLayout] = (MONTH_FIRST, ISO)
    multiline: bool = False


@dataclass(frozen=True)
class SalesCsv:
    """A set of CSV files split into lines.

    ``headers`` has one row per file and ``lines`` has one row per non-blank data line. Both include
    ``positions``: the 1-based index of each required column in the file, or 0 if it is missing.
    """

    headers: DataFrame
    lines: DataFrame
    csv_format: CsvFormat

    def files(self) -> DataFrame:
        """Return the ``accepted`` flag, ``missing_columns`` and ``records`` count for each ``file_name``."""
        required_columns = text_array(self.csv_format.header_columns)
        missing_columns = F.filter(
            required_columns, lambda _, index: get("positions", index) == 0
        )
        return self.headers.select(
            "file_name",
            _has_required_columns().alias("accepted"),
            missing_columns.alias("missing_columns"),
            "records",
        )

    def rejected_files(self) -> DataFrame:
        """Return the files that are skipped because a required column is missing."""
        return (
            self.files().where(~col("accepted")).select("file_name", "missing_columns")
        )

    def records(self) -> DataFrame:
        """Return ``file_name``, ``record_no`` and the required columns as untrimmed strings, null if missing."""
        columns = list(self.csv_format.header_columns.values())
        parsed_records = (
            self.lines.where(_has_required_columns())
            .withColumn(
                "line",
                (
                    close_unterminated_quote(col("line"))
                    if self.csv_format.multiline
                    else col("line")
                ),
            )
            .withColumn("fields", split_csv_fields("line"))
            .selectExpr(
                "file_name",
                "CAST(record_no AS BIGINT)",
                *(
                    f"get(fields, positions[{i}] - 1) AS {name}"
                    for i, name in enumerate(columns)
                ),
            )
        )
        missing_tokens = self.csv_format.missing_tokens
        return parsed_records.withColumns(
            {
                name: when(~is_one_of(name, missing_tokens), col(name))
                for name in columns
            }
        )


def _has_required_columns() -> Column:
    return ~array_contains("positions", 0)


def _is_utf8(csv_format: CsvFormat) -> bool:
    return csv_format.encoding.upper() == "UTF-8"


def _decode(raw_expr: str, csv_format: CsvFormat) -> Column:
    if _is_utf8(csv_format):
        return make_valid_utf8(expr(raw_expr).cast("string"))
    return decode(expr(raw_expr).cast("binary"), csv_format.encoding)


def _with_column_positions(
    df: DataFrame, header_expr: str, csv_format: CsvFormat
) -> DataFrame:
    header_names = transform(
        split_csv_fields(f"coalesce({header_expr}, '')"), strip_space
    )
    required_columns = text_array(csv_format.header_columns)
    positions = transform(
        required_columns, lambda name: array_position("names", name).cast("int")
    )
    return with_column_evaluated_once(
        df.withColumn("names", header_names), "positions", positions
    ).drop("names")


def from_archive(archive: DataFrame, csv_format: CsvFormat = CsvFormat()) -> SalesCsv:
    """Read CSV files from an archive table of ``file_name`` and ``content``."""
    content_without_bom = (
        f"if(startswith(content, {_BYTE_ORDER_MARK}), substr(content, 4), content)"
    )
    text = concat(
        _decode(content_without_bom if _is_utf8(csv_format) else "content", csv_format),
        lit("\n"),
    )
    if csv_format.multiline:
        lines = split_records(text)
    else:
        lines = split(F.replace(text, lit("\r\n"), lit("\n")), "\n")
    file_lines = archive.select(
        "file_name", F.filter(lines, lambda line: trim(line) != "").alias("lines")
    )
    with_positions = _with_column_positions(file_lines, "get(lines, 0)", csv_format)
    numbered_lines = with_positions.select(
        "file_name", "positions", posexplode("lines").alias("record_no", "line")
    )
    records = rebalance_scan(
        numbered_lines.where("record_no > 0"),
        "file_name",
        expr(f"record_no div {_CHUNK_LINES}"),
    )
    headers = with_positions.selectExpr(
        "file_name", "positions", "greatest(size(lines) - 1L, 0) AS records"
    )
    return SalesCsv(headers, records, csv_format)


def from_folder(
    spark: SparkSession, path: str, csv_format: CsvFormat = CsvFormat()
) -> SalesCsv:
    """Read a folder of CSV files, or a single file, regardless of file size or name.

    Each file is listed and read once, in blocks of lines. Compressed files are decompressed.
    """
    folder = SourceFolder(spark, path)
    raw_lines = read_text(spark, folder.readable_paths())
    sales_csv = from_text(raw_lines, folder, csv_format)
    # The reader returns no rows for empty files, so recover them from the file listing.
    default_positions = array_repeat(lit(0), len(csv_format.header_columns))
    headers = (
        folder.named(files.list_scanned_files(raw_lines))
        .join(sales_csv.headers, "file_name", "left")
        .select(
            "file_name",
            coalesce("positions", default_positions).alias("positions"),
            "records",
        )
        .fillna({"records": 0})
    )
    return replace(sales_csv, headers=headers)


def read_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read raw lines with the file metadata that ``from_text`` expects."""
    return _with_file_metadata(spark.read.text(paths, lineSep="\n"))


def stream_text(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from files arriving in a folder. Parse each micro-batch with ``from_text``."""
    return _with_file_metadata(
        create_file_stream_reader(spark, files_per_batch).text(folder, lineSep="\n")
    )


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS block",
        "_metadata.file_size",
        "value",
    )


def from_text(
    raw_lines: DataFrame, folder: SourceFolder, csv_format: CsvFormat = CsvFormat()
) -> SalesCsv:
    """Parse headers and number the records of complete files in ``folder``, given their lines in scan order.

    Each task numbers the lines of its own file block. One summary row per block then provides
    the file's header and the block's line offset.
    """
    lines = (
        assemble_records(raw_lines)
        if csv_format.multiline
        else _build_single_line_records(raw_lines)
    )
    file_window = Window.partitionBy("uri").orderBy("block")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = _summarize_blocks(lines).select(
        "uri",
        "block",
        "first_id",
        "size",
        (F.sum("size").over(file_window) - col("size")).alias("preceding"),
        (F.sum("size").over(full_file_window) - 1).alias("records"),
        first("first_line", ignorenulls=True).over(full_file_window).alias("header"),
        first("starts_blank").over(full_file_window).alias("starts_blank"),
        (col("file_size") - F.sum("bytes").over(full_file_window)).alias(
            "unseen_bytes"
        ),
    )
    if not _is_utf8(csv_format):
        blocks = _restore_byte_order_mark(blocks)
    blocks = _with_column_positions(
        blocks.withColumn("header", _decode_line("header", csv_format)),
        "header",
        csv_format,
    )
    blocks = stage(folder.named(blocks.drop("header", "starts_blank", "unseen_bytes")))

    block_offsets = blocks.drop("records", "size")
    block_sizes = blocks.select("uri", "block", "size")
    non_blank_lines = lines.where("line_id IS NOT NULL")
    numbered_lines = lookup(
        non_blank_lines,
        block_offsets,
        ["uri", "block"],
        counts=block_sizes,
        task_rows=grouping.TASK_ROWS,
    ).select(
        "file_name",
        "positions",
        expr("preceding + line_id - first_id AS record_no"),
        _decode_line("value", csv_format).alias("line"),
    )
    headers = blocks.where("block = 0").selectExpr(
        "file_name", "positions", "greatest(records, 0) AS records"
    )
    return SalesCsv(headers, numbered_lines.where("record_no > 0"), csv_format)


def _build_single_line_records(raw_lines: DataFrame) -> DataFrame:
    """Stage each line as its own record, with the same ID columns that ``assemble_records`` adds."""
    lines_with_ids = raw_lines.selectExpr(
        "*",
        "monotonically_increasing_id() AS scan_id",
        f"if({IS_BLANK}, NULL, monotonically_increasing_id()) AS line_id",
    )
    return stage(rebalance_scan(lines_with_ids, expr(f"scan_id div {_CHUNK_LINES}")))


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return each block's ``bytes``, non-blank line count (``size``), and first non-blank line with its ID.

    The line text is looked up separately, since selecting it in the aggregation would sort all lines.
    A shuffle join would too, so only the required line IDs are sent to the partitions holding the lines.
    """
    blocks = lines.groupBy("uri", "block", "file_size").agg(
        count("line_id").alias("size"),
        F.sum(octet_length("value") + 1).alias("bytes"),
        F.min("line_id").alias("first_id"),
        coalesce(min_by("scan_id", "line_id"), F.min("scan_id")).alias("scan_id"),
        min_by(isnull("line_id"), "scan_id").alias("starts_blank"),
    )
    blocks = stage(blocks)
    non_blank_lines = lines.where("line_id IS NOT NULL").selectExpr(
        "scan_id", "value AS first_line"
    )
    first_line_ids = blocks.select("scan_id", "size")
    first_lines = lookup(
        non_blank_lines,
        first_line_ids,
        ["scan_id"],
        "semi",
        counts="size",
        task_rows=grouping.TASK_ROWS,
    )
    return blocks.join(first_lines, "scan_id", "left").drop("scan_id")


def _decode_line(raw_expr: str, csv_format: CsvFormat) -> Column:
    raw_expr = f"binary({raw_expr})"
    return _decode(
        f"if(endswith({raw_expr}, X'0D'), substr({raw_expr}, 1, length({raw_expr}) - 1), {raw_expr})",
        csv_format,
    )


def _restore_byte_order_mark(blocks: DataFrame) -> DataFrame:
    """Restore the header's leading BOM, which Hadoop's line reader strips regardless of encoding.

    A stripped BOM is detected as three bytes unaccounted for by any line, or two without a trailing newline.
    """
    has_bom = col("unseen_bytes").isin(2, 3) & ~col("uri").rlike(
        f"{COMPRESSION_SUFFIX_PATTERN}$"
    )
    # If the first line is blank, the BOM alone becomes the header and the next line is a data record.
    header_with_bom = expr(
        f"string({_BYTE_ORDER_MARK} || binary(if(starts_blank, '', header)))"
    )
    return blocks.withColumns(
        {
            "header": when(has_bom, header_with_bom).otherwise(col("header")),
            "records": col("records") + (has_bom & col("starts_blank")).cast("int"),
        }
    )
