"""Data quality reports on the effects of cleaning rules and first-seen dimension attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    grouping,
    lit,
    min_by,
    sha2,
    to_date,
    when,
)

from tillhouse.cluster.distribution import lookup
from tillhouse.cluster.grouping import aggregate_high_cardinality
from tillhouse.cluster.scratch import materialize
from tillhouse.functions.calendar import month_start, period_label
from tillhouse.operators.cleaning import LINE_COLUMNS, clean_records, line_revenue
from tillhouse.operators.reports import sum_revenue
from tillhouse.sources import sales_csv
from tillhouse.sources.sales_csv import CsvFormat

_CLEANING_OUTCOME_SQL = """
    CASE WHEN quantity < 0 THEN 'return'
         WHEN quantity IS NULL OR quantity = 0 THEN 'no_quantity'
         WHEN unit_price IS NULL OR unit_price <= 0 THEN 'no_price'
         WHEN customer_id IS NULL THEN 'no_customer'
         WHEN description IS NULL THEN 'no_description'
         WHEN invoice_date IS NULL THEN 'no_date'
         ELSE 'sale' END"""


def summarize_cleaning_loss_by_month(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and amounts by month and first failed cleaning rule (``sale`` if none)."""
    month = month_start(to_date("invoice_date")).alias("month")
    outcomes = lines.groupBy(month, expr(_CLEANING_OUTCOME_SQL).alias("outcome")).agg(
        count("*").alias("line_count"),
        coalesce(F.sum(line_revenue()), lit(0)).alias("amount"),
    )
    return outcomes.select(
        period_label("month").alias("period"), "outcome", "line_count", "amount"
    )


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Return groups of exact duplicate sales lines and the revenue added by the extra copies."""
    groups = aggregate_high_cardinality(
        sales,
        LINE_COLUMNS,
        F.min("src_order").alias("first_src_order"),
        count("*").alias("copies"),
    )
    return groups.filter("copies > 1").select(
        "first_src_order",
        "invoice_no",
        "stock_code",
        col("customer_id").cast("string"),
        "copies",
        ((col("copies") - 1) * line_revenue()).alias("extra_revenue"),
    )


def find_dimension_conflicts(sales: DataFrame) -> DataFrame:
    """Summarize sales whose country or description differs from the dimension's first-seen value."""
    customer_columns = ["customer_id", "country"]
    product_columns = ["stock_code", "description"]
    member_key = ["dimension", "natural_key"]
    measures = ["line_count", "revenue", "first_date", "last_date"]
    variants = materialize(
        sales.groupingSets(
            [customer_columns, product_columns], *customer_columns, *product_columns
        )
        .agg(
            when(grouping("country") == 0, "customer")
            .otherwise("product")
            .alias("dimension"),
            F.min("src_order").alias("src_order"),
            count("*").alias("line_count"),
            sum_revenue(),
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
        )
        .selectExpr(
            "dimension",
            "coalesce(string(customer_id), stock_code) AS natural_key",
            "coalesce(country, description) AS line_value",
            "src_order",
            *measures,
        )
    )
    conflicts = (
        variants.groupBy(*member_key)
        .agg(
            min_by("line_value", "src_order").alias("kept_value"),
            count("*").alias("variants"),
        )
        .filter("variants > 1")
    )
    return (
        lookup(variants, conflicts, member_key)
        .filter("line_value IS DISTINCT FROM kept_value")
        .select(*member_key, "line_value", "kept_value", *measures)
    )


def audit_files(archive: DataFrame, csv_format: CsvFormat = CsvFormat()) -> DataFrame:
    """Report each CSV file's missing columns, clean record count and the file it duplicates, if any.

    Files are compared by SHA-512 digest to avoid shuffling their content.
    """
    csv = sales_csv.from_archive(archive, csv_format)
    cleaned = clean_records(csv.records(), csv_format.time_layouts)
    counts = cleaned.groupBy("file_name").agg(count("*").alias("clean_records"))
    digests = materialize(
        archive.select("file_name", sha2("content", 512).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(F.min("file_name").alias("original"))
    duplicates = lookup(digests, originals, ["digest"]).selectExpr(
        "file_name", "nullif(original, file_name) AS duplicate_of"
    )
    file_stats = (
        csv.files().join(counts, "file_name", "left").fillna({"clean_records": 0})
    )
    return file_stats.join(duplicates, "file_name")
