"""Least-squares linear trends for daily revenue.

The x axis indexes dates with sales as 0..n-1, without filling gaps. The fit is therefore determined
by three sums: ``sale_days`` (n), ``total`` (sum of y) and ``moment`` (sum of x * y). They are
exact decimals, so a fit is independent of partitioning and its values are correctly rounded.
A series has one row per date, so the date range bounds the size of every window partition.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillhouse.functions.exact import ratio, rounded_ratio

# slope = 6 * _SLOPE_NUMERATOR / (n * _INDEX_VARIANCE_FACTOR). A single date gives a slope of 0.
_SLOPE_NUMERATOR = "(2 * moment - (sale_days - 1) * total)"
_INDEX_VARIANCE_FACTOR = "CAST(greatest(sale_days * sale_days - 1, 1) AS DECIMAL(20,0))"


class Quotient(NamedTuple):
    """An exact slope or prediction, represented as a numerator and a denominator."""

    numerator: Column
    denominator: Column

    def value(self) -> Column:
        """Return the quotient as a double."""
        return ratio(self.numerator, self.denominator)

    def rounded(self, scale: int = 2) -> Column:
        """Return the quotient as a decimal, rounding half away from zero."""
        return rounded_ratio(self.numerator, self.denominator, scale)


def compute_slope() -> Quotient:
    """Return the fitted change in revenue from one sale date to the next."""
    return Quotient(
        expr(f"6 * {_SLOPE_NUMERATOR}"), expr(f"sale_days * {_INDEX_VARIANCE_FACTOR}")
    )


def predict_at(day_index: str) -> Quotient:
    """Predict revenue at ``day_index``, given as a SQL expression."""
    offset = f"CAST(2 * ({day_index}) - sale_days + 1 AS BIGINT)"
    numerator = expr(
        f"total * {_INDEX_VARIANCE_FACTOR} + 3 * {_SLOPE_NUMERATOR} * {offset}"
    )
    return Quotient(numerator, expr(f"sale_days * {_INDEX_VARIANCE_FACTOR}"))


def predict_ahead(horizon: str) -> Quotient:
    """Predict revenue ``horizon`` steps after the last date. ``horizon`` is a SQL expression."""
    return predict_at(f"sale_days - 1 + {horizon}")


def build_trend_aggregates() -> dict[str, Column]:
    """Return the three aggregate expressions that determine an indexed series' trend line."""
    return {
        "sale_days": count("*"),
        "total": F.sum("daily_revenue"),
        "moment": F.sum(expr("day_index * daily_revenue")),
    }


def index_series(daily_revenue: DataFrame, *group_cols: str) -> DataFrame:
    """Add a zero-based ``day_index``, ordered by date within each series."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("full_date")
    )
    return daily_revenue.withColumn("day_index", row_number - 1)


def fit_trend(series: DataFrame, *group_cols: str) -> DataFrame:
    """Return the trend aggregates, ``last_date`` and in-sample ``r2_score`` for each indexed series.

    The score is null for a single date and 1 for constant revenue. An empty series produces no row.
    """
    r2_score = """
        CASE WHEN count(*) = 1 THEN NULL
             WHEN min(daily_revenue) = max(daily_revenue) THEN 1
             ELSE regr_r2(daily_revenue, day_index) END AS r2_score"""
    fits = series.groupBy(*group_cols).agg(
        *(
            aggregate.alias(name)
            for name, aggregate in build_trend_aggregates().items()
        ),
        F.max("full_date").alias("last_date"),
        expr(r2_score),
    )
    return fits.filter("sale_days > 0")
