"""Common sales interface for reports and mining jobs, backed by clean lines or a stored star schema."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.cluster.concurrency import run_concurrently
from tillhouse.cluster.distribution import even_lookup, lookup, ensure_staged
from tillhouse.operators.star import (
    CUSTOMER,
    PRODUCT,
    Aggregate,
    get_first_seen_members,
)

# Frequency counts lines, not invoices.
CUSTOMER_TOTALS = (
    Aggregate("last_purchase", "max", "full_date"),
    Aggregate("frequency", "sum", "1"),
    Aggregate("monetary", "sum", "line_revenue"),
)
PRODUCT_TOTALS = (
    Aggregate("revenue", "sum", "line_revenue"),
    Aggregate("units_sold", "sum", "quantity"),
    Aggregate("line_count", "sum", "1"),
)
_LINE_COUNT_COLUMNS = {"customer_key": "frequency", "product_key": "line_count"}


class Sales(ABC):
    """A narrow fact table of sales lines with its customer and product dimensions.

    Jobs aggregate the lines by key first, then join dimension attributes such as name and country.
    """

    #: invoice_no, full_date, customer_key, product_key, quantity, line_revenue
    lines: DataFrame
    #: customer_key, customer_id, country, and optionally frequency
    customers: DataFrame
    #: product_key, stock_code, description, and optionally line_count
    products: DataFrame

    @abstractmethod
    def customer_totals(self, with_country: bool = False) -> DataFrame:
        """Return ``CUSTOMER_TOTALS`` per customer, including country only if ``with_country`` is set."""

    @abstractmethod
    def product_totals(self) -> DataFrame:
        """Return ``PRODUCT_TOTALS`` per product."""

    def with_customer(
        self, df: DataFrame, *columns: str, even: bool = False
    ) -> DataFrame:
        """Join customer columns on ``customer_key``. Set ``even`` only if ``df`` has no hot keys."""
        return self._with_members(df, self.customers, "customer_key", columns, even)

    def with_product(
        self, df: DataFrame, *columns: str, even: bool = False
    ) -> DataFrame:
        """Join product columns on ``product_key``. Set ``even`` only if ``df`` has no hot keys."""
        return self._with_members(df, self.products, "product_key", columns, even)

    def line_counts(self, key: str) -> DataFrame | None:
        """Return line counts per ``customer_key`` or ``product_key``, or None if the dimension lacks them."""
        dimension = self.customers if key == "customer_key" else self.products
        return (
            dimension.select(key, _LINE_COUNT_COLUMNS[key])
            if _LINE_COUNT_COLUMNS[key] in dimension.columns
            else None
        )

    def _with_members(
        self,
        df: DataFrame,
        dimension: DataFrame,
        key: str,
        columns: Sequence[str],
        even: bool,
    ) -> DataFrame:
        if even:
            return even_lookup(df, dimension.select(key, *columns), [key])
        if _LINE_COUNT_COLUMNS[key] in dimension.columns:
            dimension_with_counts = dimension.select(
                key, *columns, col(_LINE_COUNT_COLUMNS[key]).alias("_lines")
            )
            return lookup(df, dimension_with_counts, [key], counts="_lines")
        return lookup(
            df, dimension.select(key, *columns), [key], counts=self.line_counts(key)
        )

    def with_computed_members(self) -> Sales:
        """Return these sales with both dimensions staged, if needed, for repeated lookups."""
        return self

    def with_computed_customers(self) -> Sales:
        """Return these sales with the customer dimension staged, if needed, for repeated lookups."""
        return self

    def using(
        self, customers: DataFrame | None = None, products: DataFrame | None = None
    ) -> Sales:
        """Return a shallow copy that uses the given precomputed dimensions for lookups."""
        updated = copy(self)
        if customers is not None:
            updated.customers = customers
        if products is not None:
            updated.products = products
        return updated


class LineSales(Sales):
    """Sales backed directly by clean lines, using natural keys instead of generating surrogate keys."""

    def __init__(self, clean_lines: DataFrame) -> None:
        self._clean_lines = clean_lines

    @cached_property
    def lines(self) -> DataFrame:
        return self._clean_lines.selectExpr(
            "invoice_no",
            "full_date",
            "customer_id AS customer_key",
            "stock_code AS product_key",
            "quantity",
            "line_revenue",
        )

    @cached_property
    def customers(self) -> DataFrame:
        totals = self.customer_totals(with_country=True)
        return totals.select("customer_key", "customer_id", "country", "frequency")

    @cached_property
    def products(self) -> DataFrame:
        return self.product_totals().select(
            "product_key", "stock_code", "description", "line_count"
        )

    def customer_totals(self, with_country: bool = False) -> DataFrame:
        if with_country:
            totals = get_first_seen_members(
                self._clean_lines, CUSTOMER, CUSTOMER_TOTALS
            ).drop("src_order")
        else:
            totals = self._clean_lines.groupBy("customer_id").agg(
                *map(Aggregate.of_lines, CUSTOMER_TOTALS)
            )
        return self.with_customer(
            totals.withColumnRenamed("customer_id", "customer_key"), "customer_id"
        )

    def product_totals(self) -> DataFrame:
        totals = get_first_seen_members(self._clean_lines, PRODUCT, PRODUCT_TOTALS)
        return totals.withColumn("product_key", col("stock_code")).drop("src_order")

    def with_computed_members(self) -> Sales:
        spark = self._clean_lines.sparkSession
        return self.using(
            *run_concurrently(
                spark,
                lambda: ensure_staged(self.customers),
                lambda: ensure_staged(self.products),
            )
        )

    def with_computed_customers(self) -> Sales:
        return self.using(ensure_staged(self.customers))

    def with_customer(
        self, df: DataFrame, *columns: str, even: bool = False
    ) -> DataFrame:
        if columns == ("customer_id",):
            return df.withColumn("customer_id", col("customer_key").cast("string"))
        return super().with_customer(df, *columns, even=even)

    def with_product(
        self, df: DataFrame, *columns: str, even: bool = False
    ) -> DataFrame:
        if columns == ("stock_code",):
            return df.withColumn("stock_code", col("product_key"))
        return super().with_product(df, *columns, even=even)


class StarSales(Sales):
    """Sales backed by a stored fact table and its customer and product dimensions."""

    def __init__(
        self,
        lines: DataFrame,
        customers: DataFrame,
        products: DataFrame,
        line_counts: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.lines = lines
        self.customers = customers
        self.products = products
        self._line_counts = line_counts or {}

    def line_counts(self, key: str) -> DataFrame | None:
        return self._line_counts.get(key, super().line_counts(key))

    def customer_totals(self, with_country: bool = False) -> DataFrame:
        totals = self.lines.groupBy("customer_key").agg(
            *map(Aggregate.of_lines, CUSTOMER_TOTALS)
        )
        columns = ["customer_id", "country"] if with_country else ["customer_id"]
        return self.with_customer(totals, *columns, even=True)

    def product_totals(self) -> DataFrame:
        totals = self.lines.groupBy("product_key").agg(
            *map(Aggregate.of_lines, PRODUCT_TOTALS)
        )
        return self.with_product(totals, "stock_code", "description", even=True)
