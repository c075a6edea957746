"""Report exports and the end-to-end pipeline run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import exports
from tillhouse.plans.exports import ReportData
from tillhouse.plans.full_run import RunSettings, run_all, run_and_report
from tillhouse.queries.common import (
    extract_csv_exports,
    read_segment_labels,
    resolve_output_folder,
    read_sales,
)


def _load_report_data(spark: SparkSession, data_dir: str) -> ReportData:
    return ReportData.from_labels(
        read_sales(spark, data_dir), read_segment_labels(spark, data_dir)
    )


def export_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the seven chart datasets and return the export status of each."""
    return exports.export_reports(
        spark,
        _load_report_data(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    )


def export_api_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the reporting API's JSON datasets, then read them back and return control totals."""
    folder = resolve_output_folder(spark, output_dir)
    return exports.export_service_json(
        spark, _load_report_data(spark, data_dir), folder
    )


def run_all_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Run the CSV load, segmentation, rule mining, forecast and export; return control totals per table."""
    return run_all(
        spark,
        extract_csv_exports(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        settings,
    )


def report_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Run the full pipeline and summarize the load, segments, rules, forecast and report statuses."""
    return run_and_report(
        spark,
        extract_csv_exports(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        settings,
    )
