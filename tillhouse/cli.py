"""Command-line interface for running batch jobs and querying the stored warehouse."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from tillhouse.cluster.session import create_session
from tillhouse.functions.parsing import DAY_FIRST, ISO, MONTH_FIRST
from tillhouse.operators import reports, rules, segment_reports
from tillhouse.operators.cleaning import LINE_COLUMNS, ROW_NUMBER
from tillhouse.plans import channels, exports, mining, warehouse
from tillhouse.plans.exports import CHART_DATASETS, SERVICE_DATASETS, ReportData
from tillhouse.plans.full_run import (
    RUN_REPORT,
    WAREHOUSE_FOLDER,
    RunSettings,
    get_failed_reports,
    run_all,
)
from tillhouse.sources.archive import read_as_archive
from tillhouse.sources.sales_csv import HEADER_COLUMNS, CsvFormat
from tillhouse.sources.store import MissingTableError, TableStore
from tillhouse.sources.tables import create_local_dataframe

_DATASETS = SERVICE_DATASETS | CHART_DATASETS
_RANKINGS = {
    "countries": reports.revenue_by_country,
    "products": reports.top_products,
    "descriptions": reports.top_descriptions,
}


def _open_store(spark: SparkSession, args: argparse.Namespace) -> TableStore:
    return TableStore(spark, f"{args.output}/{WAREHOUSE_FOLDER}")


def _build_csv_format(args: argparse.Namespace) -> CsvFormat:
    timestamp_formats = (DAY_FIRST if args.day_first else MONTH_FIRST, ISO)
    column_to_header = {
        column: header for header, column in HEADER_COLUMNS.items()
    } | dict(args.header)
    header_to_column = {header: column for column, header in column_to_header.items()}
    if len(header_to_column) < len(column_to_header):
        raise SystemExit("each column needs a header name of its own")
    return CsvFormat(
        args.encoding,
        header_to_column,
        time_layouts=timestamp_formats,
        multiline=args.multiline,
    )


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    overrides = {
        field.name: getattr(args, field.name)
        for field in fields(RunSettings)
        if field.name in args
    }
    return run_all(
        spark,
        args.input,
        args.output,
        RunSettings(_build_csv_format(args), **overrides),
    )


def _get_run_status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _open_store(spark, args).read(RUN_REPORT).orderBy("step", "measure")


def _add_exports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return channels.add_exports(
        _open_store(spark, args),
        read_as_archive(spark, args.input),
        _build_csv_format(args),
    )


def _build_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _DATASETS[args.name].build(
        ReportData.from_warehouse(_open_store(spark, args))
    )


def _get_top_ranking(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = _open_store(spark, args)
    if args.ranking == "rules":
        return rules.get_top_rules(store.read(mining.RULES), args.limit)
    return _RANKINGS[args.ranking](warehouse.read_star_sales(store), args.limit)


def _get_customer_detail(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report_data = ReportData.from_warehouse(_open_store(spark, args))
    return segment_reports.customer_detail(
        report_data.customers(), report_data.segments(), args.id.strip()
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return warehouse.run_sql(_open_store(spark, args), args.statement)


def _export_json(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report_data = ReportData.from_warehouse(_open_store(spark, args))
    return exports.export_service_json(spark, report_data, f"{args.output}/service")


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return create_local_dataframe(
        spark,
        [[folder] for folder in _open_store(spark, args).unused_folders()],
        "folder string",
    )


def _parse_header_mapping(text: str) -> tuple[str, str]:
    column, _, header = text.partition("=")
    valid_columns = [*LINE_COLUMNS, ROW_NUMBER]
    if column not in valid_columns or not header:
        raise argparse.ArgumentTypeError(
            f"expected COLUMN=NAME with one of {', '.join(valid_columns)}"
        )
    return column, header


def _make_value_or_all_parser(
    convert: Callable[[str], object],
) -> Callable[[str], object]:
    return lambda text: None if text == "all" else convert(text)


def _add_csv_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="a CSV file, or a folder of them"
    )
    parser.add_argument("--encoding", default=CsvFormat().encoding)
    parser.add_argument(
        "--header",
        type=_parse_header_mapping,
        action="append",
        default=[],
        metavar="COLUMN=NAME",
        help="what the files call a column, such as 'unit_price=Price'; may be repeated",
    )
    parser.add_argument(
        "--day-first", action="store_true", help="read 3/7/2024 as 3 July"
    )
    parser.add_argument(
        "--multiline", action="store_true", help="quoted values may hold line breaks"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--output", required=True, help="the folder that holds a run's results"
        )
        subparser.set_defaults(action=action)
        return subparser

    defaults = RunSettings()
    run_parser = add_command(
        "run", _run_pipeline, "load CSV files, segment, mine, forecast and export"
    )
    _add_csv_options(run_parser)
    run_parser.add_argument("--clusters", type=int, default=defaults.clusters)
    run_parser.add_argument(
        "--cluster-tolerance",
        type=float,
        default=defaults.cluster_tolerance,
        help="stop once a step would move at most this share of the customers",
    )
    run_parser.add_argument(
        "--country",
        type=_make_value_or_all_parser(str),
        default=defaults.country,
        help="or 'all'",
    )
    run_parser.add_argument(
        "--item-count",
        type=_make_value_or_all_parser(int),
        default=defaults.item_count,
        help="or 'all'",
    )
    run_parser.add_argument(
        "--sample-size", type=int, help="mine a sample of this many baskets"
    )
    run_parser.add_argument("--min-support", type=float, default=defaults.min_support)
    run_parser.add_argument(
        "--min-confidence", type=float, default=defaults.min_confidence
    )
    run_parser.add_argument("--forecast-days", type=int, default=defaults.forecast_days)
    run_parser.add_argument("--seed", type=int, default=defaults.seed)

    add_command("status", _get_run_status, "print how the latest finished run went")
    _add_csv_options(
        add_command(
            "add-exports", _add_exports, "add further CSV files to the stored warehouse"
        )
    )
    add_command("report", _build_report, "print a report").add_argument(
        "name", choices=_DATASETS
    )
    top_parser = add_command("top", _get_top_ranking, "print the head of a ranking")
    top_parser.add_argument("ranking", choices=[*_RANKINGS, "rules"])
    top_parser.add_argument("--limit", type=int, default=10)
    add_command(
        "customer", _get_customer_detail, "print one customer's details"
    ).add_argument("id")
    add_command("sql", _run_sql, "answer SQL over the stored tables").add_argument(
        "statement"
    )
    add_command(
        "export-json", _export_json, "write the reporting service's answers as JSON"
    )
    add_command(
        "unused",
        _list_unused_folders,
        "list the folders of replaced data, which no table needs any more",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its result as one JSON record per line.

    The exit code is 1 if a table is missing, or if a run could not publish one of its reports.
    """
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session()
    try:
        result_df = args.action(spark, args)
    except MissingTableError as error:
        print(error, file=sys.stderr)
        return 1
    json_df = result_df.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    for (record,) in json_df.toLocalIterator():
        print(record)
    if args.action is _run_pipeline and (
        failed_reports := get_failed_reports(_open_store(spark, args))
    ):
        print(f"failed reports: {', '.join(failed_reports)}", file=sys.stderr)
        return 1
    return 0
