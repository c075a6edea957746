"""Parse and validate raw invoice lines to produce sales.

A sale is a line with a positive quantity and price, a customer, a description and a date. Returns
are identified by quantity alone, duplicate lines are kept, and text is never trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, to_date

from tillhouse.cluster.distribution import with_column_evaluated_once
from tillhouse.functions.parsing import (
    ISO,
    MONTH_FIRST,
    TimeLayout,
    parse_number,
    parse_time,
)

LINE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)
#: Optional column in raw records that holds a source-assigned row number.
ROW_NUMBER = "row_no"
# Columns that can cause a rejection. The first failure in this order is reported.
_VALIDATED_COLUMNS = (
    "quantity",
    "unit_price",
    "customer_id",
    "description",
    "invoice_date",
)


def is_sale() -> Column:
    """Return a predicate for typed lines that are sales. It can be fully pushed down to Parquet scans."""
    return expr(
        "quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL"
        " AND description IS NOT NULL AND invoice_date IS NOT NULL"
    )


def line_revenue() -> Column:
    """Return quantity times price as an exact decimal, so totals do not depend on summation order."""
    return expr("quantity * unit_price")


def filter_valid_sales(lines: DataFrame) -> DataFrame:
    """Filter typed lines to valid sales and add ``full_date`` and ``line_revenue``."""
    return _with_measures(lines.filter(is_sale()))


def clean_records(
    records: DataFrame, time_layouts: Sequence[TimeLayout] = (MONTH_FIRST, ISO)
) -> DataFrame:
    """Parse raw records and return the valid sales with ``full_date``, ``line_revenue`` and ``src_order``.

    ``src_order`` sorts by file name and record number. If present, ``row_no`` takes precedence, so the order
    does not depend on how records were split across files. An unparseable ``row_no`` is null and sorts first.
    """
    row_number_exprs = [f"try_cast({ROW_NUMBER} AS BIGINT) AS {ROW_NUMBER}"] * (
        ROW_NUMBER in records.columns
    )
    order_fields = ", ".join([*row_number_exprs, "file_name", "record_no"])
    is_valid = " AND ".join(f"typed.{name} IS NOT NULL" for name in _VALIDATED_COLUMNS)
    columns = [
        f"typed.{name}" if name in _VALIDATED_COLUMNS else name for name in LINE_COLUMNS
    ]
    sales = _with_typed_values(records, time_layouts).filter(is_valid)
    return _with_measures(
        sales.selectExpr(
            "file_name", "record_no", *columns, f"struct({order_fields}) AS src_order"
        )
    )


def get_rejected_records(
    records: DataFrame, time_layouts: Sequence[TimeLayout] = (MONTH_FIRST, ISO)
) -> DataFrame:
    """Return raw records that fail validation, with the first ``failed_column`` and its ``raw_value``.

    ``reason`` is ``missing``, ``not_positive`` or ``unreadable``.
    """
    failure_cases = " ".join(
        f"WHEN typed.{name} IS NULL THEN struct('{name}' AS failed_column, {name} AS raw_value)"
        for name in _VALIDATED_COLUMNS
    )
    reason_expr = """
        CASE WHEN failure.raw_value IS NULL THEN 'missing'
             WHEN failure.failed_column = 'quantity' AND units <= 0 THEN 'not_positive'
             WHEN failure.failed_column = 'unit_price' AND price <= 0 THEN 'not_positive'
             ELSE 'unreadable' END AS reason"""
    return (
        _with_typed_values(records, time_layouts)
        .withColumn("failure", expr(f"CASE {failure_cases} END"))
        .filter("failure IS NOT NULL")
        .selectExpr(
            *records.columns, "failure.failed_column", reason_expr, "failure.raw_value"
        )
    )


def _with_measures(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {"full_date": to_date("invoice_date"), "line_revenue": line_revenue()}
    )


def _with_typed_values(
    records: DataFrame, time_layouts: Sequence[TimeLayout]
) -> DataFrame:
    """Add a ``typed`` struct with each validated column's parsed value, or null if validation fails."""
    parsed_struct = struct(
        parse_number("quantity").alias("units"),
        F.round(parse_number("unit_price"), 4).alias("price"),
        parse_number("customer_id").alias("buyer"),
        parse_time("invoice_date", time_layouts).alias("sold_at"),
    )
    typed_expr = """
        struct(
            CASE WHEN units > 0 AND floor(units) = ceil(units) THEN try_cast(units AS INT) END AS quantity,
            CASE WHEN price > 0 THEN try_cast(price AS DECIMAL(18,4)) END AS unit_price,
            try_cast(if(buyer < 0, ceil(buyer), floor(buyer)) AS BIGINT) AS customer_id,
            description,
            sold_at AS invoice_date
        )"""
    parsed_records = with_column_evaluated_once(
        records, "parsed", parsed_struct
    ).select(*records.columns, "parsed.*")
    return with_column_evaluated_once(parsed_records, "typed", expr(typed_expr))
