"""Publish the datasets for the dashboard charts and the reporting service."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.cluster.concurrency import memoize, run_concurrently
from tillhouse.cluster.scratch import materialize
from tillhouse.functions.calendar import MONTH_NAMES
from tillhouse.operators import forecast, reports, rfm, segment_reports
from tillhouse.operators.sales import Sales
from tillhouse.operators.segments import with_labels
from tillhouse.operators.star import CUSTOMER
from tillhouse.plans.mining import DAILY_REVENUE, FORECAST, SEGMENTS
from tillhouse.plans.warehouse import read_star_sales
from tillhouse.sources.store import Snapshot
from tillhouse.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportData:
    """Sales data and intermediate results shared across reports.

    Results are loaded lazily, so a missing one fails only the reports that depend on it.
    """

    sales: Sales
    customers: Callable[[], DataFrame]
    segments: Callable[[], DataFrame]
    series: Callable[[], DataFrame]
    forecast: Callable[[], DataFrame]

    @classmethod
    def from_warehouse(cls, tables: Snapshot) -> ReportData:
        """Create report inputs from the stored star schema, segments and forecast."""
        table_names = (CUSTOMER.table, SEGMENTS, DAILY_REVENUE, FORECAST)
        return cls(
            read_star_sales(tables),
            *(partial(tables.read, name) for name in table_names),
        )

    @classmethod
    def from_labels(cls, sales: Sales, labels: DataFrame) -> ReportData:
        """Create report inputs from sales and previously assigned segment labels."""
        customers = memoize(
            lambda: rfm.compute_rfm_metrics(sales, "customer_key", "country")
        )
        series = memoize(lambda: materialize(forecast.build_revenue_series(sales)))
        return cls(
            sales,
            customers,
            lambda: with_labels(customers(), labels),
            series,
            lambda: forecast.forecast_revenue(series()),
        )


class DatasetSpec(NamedTuple):
    """A published dataset's builder function and the columns summed for its control total."""

    build: Callable[[ReportData], DataFrame]
    amounts: Sequence[str] = ("revenue",)


def _get_top_countries(data: ReportData, limit: int) -> DataFrame:
    return reports.revenue_by_country(data.sales.using(data.customers()), limit)


_MONTHLY_REVENUE_DATASET = DatasetSpec(lambda data: reports.monthly_revenue(data.sales))
_TIMELINE_DATASET = DatasetSpec(
    lambda data: forecast.actual_vs_forecast(data.series(), data.forecast())
)

# Datasets for the dashboard's seven charts, keyed by output directory name.
CHART_DATASETS = {
    "01_revenue_by_country": DatasetSpec(
        lambda data: _get_top_countries(data, 10).select("country", "revenue")
    ),
    "02_monthly_revenue": _MONTHLY_REVENUE_DATASET,
    "03_customer_segments": DatasetSpec(
        lambda data: segment_reports.compute_segment_distribution(data.segments()),
        ["avg_revenue"],
    ),
    "04_top_products": DatasetSpec(lambda data: reports.top_descriptions(data.sales)),
    "05_revenue_forecast": _TIMELINE_DATASET,
    "06_dow_heatmap": DatasetSpec(
        lambda data: reports.pivot_weekday_month_revenue(data.series()),
        [name.lower() for name in MONTH_NAMES],
    ),
    "07_rfm_scatter": DatasetSpec(
        lambda data: segment_reports.build_scatter_points(data.segments()), ["monetary"]
    ),
}

# Datasets served by the reporting service.
SERVICE_DATASETS = {
    "warehouse_summary": DatasetSpec(
        lambda data: reports.warehouse_summary(data.sales), ["total_revenue"]
    ),
    "top_products": DatasetSpec(lambda data: reports.top_products(data.sales)),
    "segment_summary": DatasetSpec(
        lambda data: segment_reports.segment_summary(data.segments()),
        ["total_monetary"],
    ),
    "revenue_by_country": DatasetSpec(lambda data: _get_top_countries(data, 20)),
    "monthly_revenue": _MONTHLY_REVENUE_DATASET,
    "actual_vs_forecast": _TIMELINE_DATASET,
    "customer_detail": DatasetSpec(
        lambda data: segment_reports.get_customer_details(
            data.customers(), data.segments()
        ),
        ["monetary"],
    ),
}


def compute_control_totals(
    df: DataFrame, amount_columns: Sequence[str]
) -> tuple[int, float | None]:
    """Return the row count and the grand total of ``amount_columns`` (``None`` if no columns are given)."""
    row_count, *sums = df.agg(count("*"), *map(F.sum, amount_columns)).first()
    return row_count, (
        float(sum(total or 0 for total in sums)) if amount_columns else None
    )


def _publish(
    data: ReportData, dataset: DatasetSpec, path: str, file_format: str
) -> tuple[int, float]:
    """Overwrite one dataset, then read it back and return its control totals."""
    df = dataset.build(data)
    df.write.save(path, file_format, "overwrite", ignoreNullFields=False)
    written_df = df.sparkSession.read.load(
        path, file_format, df.schema, mode="FAILFAST"
    )
    return compute_control_totals(written_df, dataset.amounts)


def export_reports(
    spark: SparkSession, data: ReportData, output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite each chart's dataset in its own subdirectory and return one status row per report.

    A report that fails is logged with its error and does not stop the others.
    """
    return publish_reports(spark, data, output_dir, file_format).drop("error")


def publish_reports(
    spark: SparkSession, data: ReportData, output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Like ``export_reports``, with an additional ``error`` column for failed reports."""

    def export(name: str, dataset: DatasetSpec) -> tuple:
        try:
            return (
                name,
                "ok",
                *_publish(data, dataset, f"{output_dir}/{name}", file_format),
                None,
            )
        except Exception as error:
            log.exception("report %s failed", name)
            return name, "failed", None, None, f"{type(error).__name__}: {error}"

    statuses = run_concurrently(
        spark, *(partial(export, *entry) for entry in CHART_DATASETS.items())
    )
    schema = (
        "report string, status string, row_count bigint, total double, error string"
    )
    return create_local_dataframe(spark, statuses, schema)


def export_service_json(
    spark: SparkSession, data: ReportData, output_dir: str
) -> DataFrame:
    """Overwrite each service dataset as JSON in its own subdirectory and return their control totals."""

    def export(name: str, dataset: DatasetSpec) -> tuple:
        return name, *_publish(data, dataset, f"{output_dir}/{name}", "json")

    totals = run_concurrently(
        spark, *(partial(export, *entry) for entry in SERVICE_DATASETS.items())
    )
    return create_local_dataframe(
        spark, totals, "dataset string, records bigint, total double"
    )
