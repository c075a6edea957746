"""End-to-end batch pipeline: load CSV files into the warehouse, fit the models and publish reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import NumericType

from tillhouse.cluster.concurrency import run_concurrently
from tillhouse.cluster.scratch import scratch_scope
from tillhouse.operators.forecast import FORECAST_DAYS
from tillhouse.operators.itemsets import HOME_MARKET, MIN_SUPPORT, TOP_ITEMS
from tillhouse.operators.rules import MIN_CONFIDENCE
from tillhouse.operators.segments import CONVERGENCE_TOLERANCE
from tillhouse.operators.star import CUSTOMER, DIM_DATE, FACT_TABLE, PRODUCT
from tillhouse.plans import mining
from tillhouse.plans.exports import ReportData, compute_control_totals, publish_reports
from tillhouse.plans.warehouse import load_warehouse, read_star_sales
from tillhouse.sources.sales_csv import CsvFormat
from tillhouse.sources.store import Snapshot, TableStore
from tillhouse.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

WAREHOUSE_FOLDER = "warehouse"
REPORTS_FOLDER = "reports"
RULES_FILE = "association_rules.json"
# Audit tables for the latest run.
LOAD_STATS = "load_stats"
FORECAST_SUMMARY = "forecast_summary"
REPORT_STATUSES = "report_statuses"
RUN_REPORT = "run_report"
_REPORT_COLUMN_TYPES = {
    "figure": "double",
    "detail": "string",
    "customers": "bigint",
    "revenue": "double",
}

# Maps each output table to the columns summed for its control total.
_CONTROL_TOTAL_COLUMNS = {
    DIM_DATE: [],
    CUSTOMER.table: [],
    PRODUCT.table: [],
    FACT_TABLE: ["line_revenue"],
    mining.SEGMENTS: ["monetary"],
    mining.ITEMSETS: [],
    mining.RULES: [],
    mining.DAILY_REVENUE: ["daily_revenue"],
    mining.FORECAST: ["forecasted_revenue"],
}


@dataclass(frozen=True)
class RunSettings:
    """Pipeline settings. Set ``country``, ``item_count`` or ``sample_size`` to ``None`` for no restriction."""

    csv_format: CsvFormat = CsvFormat()
    clusters: int = 4
    country: str | None = HOME_MARKET
    item_count: int | None = TOP_ITEMS
    sample_size: int | None = None
    min_support: float = MIN_SUPPORT
    min_confidence: float = MIN_CONFIDENCE
    forecast_days: int = FORECAST_DAYS
    seed: int = 42
    cluster_tolerance: float = CONVERGENCE_TOLERANCE


def run_all(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Run the full pipeline and return each table's row count and control total.

    Wraps ``run_and_report`` for callers that reconcile the stored tables afterwards.
    """
    run_and_report(spark, input_folder, output_folder, settings)
    store = TableStore(spark, f"{output_folder}/{WAREHOUSE_FOLDER}")

    def compute_table_totals(table_name: str, amount_columns: list[str]) -> tuple:
        return table_name, *compute_control_totals(
            store.read(table_name), amount_columns
        )

    totals = run_concurrently(
        spark,
        *(
            partial(compute_table_totals, *entry)
            for entry in _CONTROL_TOTAL_COLUMNS.items()
        ),
    )
    return create_local_dataframe(
        spark, totals, "table_name string, row_count bigint, amount double"
    )


def run_and_report(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Load, segment, mine, forecast and export, then write and return the ``run_report`` table.

    The report has one row per ``step`` and ``measure``, covering load statistics, segment sizes, itemset
    and rule counts, forecast fit and report statuses. Errors from failed reports are stored in the
    ``report_statuses`` table. Each step overwrites its own output, so an interrupted run can safely be
    restarted.
    """
    store = TableStore(spark, f"{output_folder}/{WAREHOUSE_FOLDER}")
    load_stats = load_warehouse(store, input_folder, settings.csv_format)
    sales = read_star_sales(store)

    def write_and_log(table_name: str, df: DataFrame) -> None:
        for (row_json,) in (
            store.replace(table_name, df.coalesce(1))
            .selectExpr("to_json(struct(*))")
            .collect()
        ):
            log.info("%s: %s", table_name, row_json)

    def mine_and_publish() -> mining.MinedRules:
        mining_result = mining.mine_basket_rules(
            store,
            sales,
            settings.country,
            settings.item_count,
            settings.min_support,
            settings.min_confidence,
            settings.sample_size,
            settings.seed,
        )
        mining.publish_top_rules(mining_result.rules, f"{output_folder}/{RULES_FILE}")
        return mining_result

    def fit_models_and_publish_reports() -> None:
        run_concurrently(
            spark,
            lambda: mining.segment_customers(
                store,
                sales,
                settings.clusters,
                settings.seed,
                settings.cluster_tolerance,
            ),
            lambda: write_and_log(
                FORECAST_SUMMARY,
                mining.run_forecast(store, sales, settings.forecast_days),
            ),
        )
        report_data = ReportData.from_warehouse(store)
        write_and_log(
            REPORT_STATUSES,
            publish_reports(spark, report_data, f"{output_folder}/{REPORTS_FOLDER}"),
        )

    with scratch_scope():
        write_load_stats = partial(write_and_log, LOAD_STATS, load_stats)
        mining_result, *_ = run_concurrently(
            spark, mine_and_publish, fit_models_and_publish_reports, write_load_stats
        )
    return store.replace(RUN_REPORT, _build_run_report(store, mining_result))


def _build_run_report(
    snapshot: Snapshot, mining_result: mining.MinedRules
) -> DataFrame:
    counts = [
        (mining.ITEMSETS, mining_result.itemset_count),
        (mining.RULES, mining_result.rule_count),
    ]
    segments = snapshot.read(mining.SEGMENTS).groupBy("segment_label")
    segments = segments.agg(
        count("*").alias("members"), F.sum("monetary").alias("spend")
    )
    steps = [
        _build_step_rows(
            "load",
            _unpivot_summary(snapshot.read(LOAD_STATS)),
            "name",
            figure="number",
            detail="text",
        ),
        _build_step_rows(
            "segments", segments, "segment_label", customers="members", revenue="spend"
        ),
        _build_step_rows(
            "rules",
            create_local_dataframe(snapshot.spark, counts, "name string, size bigint"),
            "name",
            figure="size",
        ),
        _build_step_rows(
            "forecast",
            _unpivot_summary(snapshot.read(FORECAST_SUMMARY)),
            "name",
            figure="number",
            detail="text",
        ),
        _build_step_rows(
            "reports",
            snapshot.read(REPORT_STATUSES),
            "report",
            figure="row_count",
            detail="status",
        ),
    ]
    return reduce(DataFrame.union, steps)


def _build_step_rows(
    step: str, df: DataFrame, measure_column: str, **column_mapping: str
) -> DataFrame:
    """Build a step's report rows. ``column_mapping`` maps report columns to source columns; the rest are null."""
    value_exprs = (
        f"{dtype}({column_mapping.get(name, 'NULL')}) AS {name}"
        for name, dtype in _REPORT_COLUMN_TYPES.items()
    )
    return df.selectExpr(
        f"'{step}' AS step", f"{measure_column} AS measure", *value_exprs
    )


def _unpivot_summary(summary: DataFrame) -> DataFrame:
    """Unpivot each column into a row with its ``name`` and value: ``number`` if numeric, otherwise ``text``."""
    stack_args = [
        (
            f"'{field.name}', double({field.name}), NULL"
            if isinstance(field.dataType, NumericType)
            else f"'{field.name}', NULL, string({field.name})"
        )
        for field in summary.schema
    ]
    return summary.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (name, number, text)"
    )


def get_failed_reports(snapshot: Snapshot) -> list[str]:
    """Return the names of the reports that failed to publish in the latest run."""
    return sorted(
        row.report
        for row in snapshot.read(REPORT_STATUSES).filter("status != 'ok'").collect()
    )
