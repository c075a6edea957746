"""End-to-end pipeline tests on a small CSV file, with hand-calculated expected results."""

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, collect_tuples, measure_row_metrics
from tillhouse import cli
from tillhouse.operators import baskets, forecast, reports, rfm, star
from tillhouse.plans import exports, full_run, mining, warehouse
from tillhouse.plans.exports import ReportData
from tillhouse.plans.full_run import run_all
from tillhouse.sources.store import MissingTableError, TableStore

# Synthetic sales covering a leading return, a duplicate line, a renamed product, a customer changing
# country and two stock codes sharing a description. The last five records are not valid sales.
SALES_CSV = """\
InvoiceNo, StockCode ,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
C900,P1,RETURNED MUG,-1,12/30/2010 8:00,2.50,10.0,Spain
1001,P1,RED MUG ,4,12/30/2010 8:26,2.50,10.0,United Kingdom
1001,P2,BLUE  BAG,2,12/30/2010 8:26,5.00,10.0,United Kingdom
1001,P2,BLUE  BAG,2,12/30/2010 8:26,5.00,10.0,United Kingdom
1002,P1,MUG RENAMED,2,12/30/2010 9:00,2.50,9.0,United Kingdom
1002,P2,BLUE  BAG,1,12/30/2010 9:00,5.00,9.0,United Kingdom
1003,P3,"CAFÉ 7"" TIN, RED",10,1/2/2011 10:15,4.00,11.0,France
1004,P4,BLUE  BAG,10,1/3/2011 11:00,6.00,10.0,Germany
1005,P1,RED MUG ,2,1/4/2011 12:00,2.50,12.0,United Kingdom
1006,P3,"CAFÉ 7"" TIN, RED",20,1/7/2011 23:59,4.00,100.0,France
1007,P1,RED MUG ,0,1/8/2011 9:00,2.50,13.0,France
1008,P1,RED MUG ,1,1/8/2011 9:00,0,13.0,France
1009,P1,RED MUG ,1,1/8/2011 9:00,2.50,,France
1010,P5,,1,1/8/2011 9:00,2.50,13.0,France
1011,P5,NA,1,1/8/2011 9:00,2.50,13.0,France
"""
TIN = 'CAFÉ 7" TIN, RED'
MUG = "RED MUG "
BAG = "BLUE  BAG"
UK = "United Kingdom"


@pytest.fixture(scope="module")
def csv_folder(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("csv")
    (input_dir / "sales.csv").write_text(SALES_CSV, "latin-1")
    return str(input_dir)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("out put")


@pytest.fixture(scope="module")
def totals(spark, csv_folder, output):
    return collect_tuples(run_all(spark, csv_folder, str(output)))


@pytest.fixture
def tables(spark, output, totals):
    return TableStore(spark, str(output / "warehouse"))


@pytest.fixture
def sales(tables):
    return warehouse.read_star_sales(tables)


@pytest.fixture
def command(output, totals, capsys):
    def run_cli(*args):
        assert cli.main([*args, "--output", str(output)]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_control_totals(totals):
    assert totals == [
        ("dim_date", 5, None),
        ("dim_customer", 5, None),
        ("dim_product", 4, None),
        ("fact_sales_line", 9, 225.0),
        ("mining_customer_segment", 5, 225.0),
        ("frequent_itemsets", 3, None),
        ("association_rules", 2, None),
        ("mining_daily_revenue", 5, 225.0),
        ("mining_revenue_forecast", 30, 3712.5),
    ]


def test_full_run_is_idempotent(spark, command, csv_folder, totals, tables):
    assert [
        tuple(record.values()) for record in command("run", "--input", csv_folder)
    ] == totals
    reopened_store = TableStore(spark, tables.root)
    for name in tables.names():
        assert_same_rows(reopened_store.read(name), collect_tuples(tables.read(name)))


def test_dimensions_keep_first_seen_attributes(tables):
    expected_customers = [
        (1, "10", UK),
        (2, "9", UK),
        (3, "11", "France"),
        (4, "12", UK),
        (5, "100", "France"),
    ]
    expected_products = [(1, "P1", MUG), (2, "P2", BAG), (3, "P3", TIN), (4, "P4", BAG)]
    assert_same_rows(tables.read("dim_customer"), expected_customers)
    assert_same_rows(tables.read("dim_product"), expected_products)
    expected_date_row = (
        20110102,
        date(2011, 1, 2),
        2011,
        1,
        1,
        "January",
        52,
        6,
        "Sunday",
    )
    assert expected_date_row in collect_tuples(tables.read("dim_date"))


def test_summaries(sales):
    assert collect_tuples(reports.load_stats(sales)) == [
        (9, 5, 4, 5, 225, "2010-12-30 → 2011-01-07")
    ]
    assert collect_tuples(reports.warehouse_summary(sales)) == [
        (9, 5, 4, 225, "2010-12-30 to 2011-01-07")
    ]


def test_rankings(sales):
    assert collect_tuples(reports.revenue_by_country(sales)) == [
        (1, "France", 120, 2, 100),
        (2, UK, 105, 4, 87.5),
    ]
    assert collect_tuples(reports.top_products(sales, 2)) == [
        (1, "P3", TIN, 120, 30),
        (2, "P4", BAG, 60, 10),
    ]
    assert collect_tuples(reports.top_descriptions(sales, None)) == [
        (1, TIN, 120),
        (2, BAG, 85),
        (3, MUG, 20),
    ]


def test_calendar_reports(sales):
    assert collect_tuples(reports.monthly_revenue(sales)) == [
        (2010, 12, "December", "2010-12", 40, 2, 0.0),
        (2011, 1, "January", "2011-01", 185, 4, 1.0),
    ]
    pivot_df = reports.pivot_weekday_month_revenue(
        reports.compute_daily_revenue(sales.lines), unit=1
    )
    assert collect_tuples(pivot_df.select("day_name", "january", "december")) == [
        ("Monday", 60, None),
        ("Tuesday", 5, None),
        ("Thursday", None, 40),
        ("Friday", 80, None),
        ("Sunday", 40, None),
    ]


def test_rfm_scores(sales):
    assert sorted(
        collect_tuples(rfm.with_rfm_scores(rfm.compute_rfm_metrics(sales)))
    ) == [
        ("10", 5, 4, 90, 3, 4, 4, 11),
        ("100", 1, 1, 80, 4, 1, 3, 8),
        ("11", 6, 1, 40, 2, 1, 2, 5),
        ("12", 4, 1, 5, 4, 2, 1, 7),
        ("9", 9, 2, 10, 1, 3, 1, 5),
    ]


def test_forecast(tables):
    summary_df = forecast.summarize_forecast(tables.read(mining.DAILY_REVENUE))
    start_date = date(2011, 1, 8)
    end_date = date(2011, 2, 6)
    assert collect_tuples(summary_df) == [
        ("LinearRegression", 0.0653, 4.5, 36, start_date, end_date, Decimal("123.75"))
    ]
    forecast_by_date = dict(collect_tuples(tables.read(mining.FORECAST)))
    assert (forecast_by_date[start_date], forecast_by_date[end_date]) == (58.5, 189)


def test_baskets_and_published_rules(sales, output):
    uk_baskets_df = baskets.build_baskets(sales, baskets.get_market_lines(sales, UK))
    both_items = [BAG, MUG]
    assert_same_rows(
        uk_baskets_df,
        [
            ("1001", both_items, 2),
            ("1002", both_items, 2),
            ("1004", [BAG], 1),
            ("1005", [MUG], 1),
        ],
    )
    metrics = {"support": 0.5, "confidence": 0.6667, "lift": 0.8889}
    assert json.loads((output / "association_rules.json").read_text()) == [
        {"antecedents": [BAG], "consequents": [MUG], **metrics},
        {"antecedents": [MUG], "consequents": [BAG], **metrics},
    ]


def test_failed_report_does_not_block_other_reports(spark, tables, tmp_path, caplog):
    broken_data = replace(
        ReportData.from_warehouse(tables), forecast=lambda: tables.read("absent")
    )
    statuses_df = exports.export_reports(spark, broken_data, str(tmp_path))
    assert collect_tuples(statuses_df.filter("status != 'ok'")) == [
        ("05_revenue_forecast", "failed", None, None)
    ]
    assert len(list(tmp_path.iterdir())) == 6
    assert (
        "report 05_revenue_forecast failed" in caplog.text
        and "no finished table" in caplog.text
    )


def test_service_json_round_trip(spark, command, tables, output):
    assert command("export-json") == command("export-json")
    data = ReportData.from_warehouse(tables)
    for name, dataset in exports.SERVICE_DATASETS.items():
        expected_df = dataset.build(data)
        assert_same_rows(
            spark.read.json(str(output / "service" / name), expected_df.schema),
            collect_tuples(expected_df),
        )


def test_interrupted_load_is_not_queryable_until_rerun(
    spark, store, csv_folder, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(star, "fact_table", interrupt)
        warehouse.load_warehouse(store, csv_folder)
    reopened_store = TableStore(spark, store.root)
    with pytest.raises(MissingTableError):
        warehouse.run_sql(reopened_store, "SELECT * FROM dim_customer")
    warehouse.load_warehouse(reopened_store, csv_folder)
    assert (
        warehouse.run_sql(reopened_store, "SELECT * FROM fact_sales_line").count() == 9
    )


def test_cli_query_commands(command):
    join_sql = """SELECT count(*) AS lines FROM fact_sales_line JOIN dim_date USING (date_key)
                JOIN dim_customer USING (customer_key) JOIN dim_product USING (product_key)"""
    assert command("sql", join_sql) == [{"lines": 9}]
    assert [
        record["stock_code"] for record in command("top", "products", "--limit", "2")
    ] == ["P3", "P4"]
    assert len(command("top", "rules", "--limit", "1")) == 1
    assert command("report", "segment_summary")[0]["segment_label"] == "Champions"
    (customer,) = command("customer", " 10 ")
    assert (customer["country"], customer["frequency"], customer["monetary"]) == (
        UK,
        4,
        90,
    )
    assert command("customer", "13") == []


def test_query_before_first_run_reports_missing_table(spark, tmp_path, capsys):
    assert cli.main(["top", "products", "--output", str(tmp_path)]) == 1
    assert "no finished table" in capsys.readouterr().err


def test_run_stores_stats_and_report_statuses(tables):
    assert collect_tuples(tables.read(full_run.LOAD_STATS)) == [
        (9, 5, 4, 5, 225, "2010-12-30 → 2011-01-07")
    ]
    assert tables.read(full_run.FORECAST_SUMMARY).first().slope_per_day == 4.5
    assert [row.status for row in tables.read(full_run.REPORT_STATUSES).collect()] == [
        "ok"
    ] * 7


def test_run_accepts_custom_headers_and_exits_nonzero_on_report_failure(
    spark, tmp_path, monkeypatch, capsys
):
    csv_text = SALES_CSV.replace("UnitPrice", "Price = net").replace(
        "TIN, RED", "TIN,\nRED"
    )
    (tmp_path / "sales.csv").write_text(csv_text, "latin-1")
    broken_spec = exports.DatasetSpec(lambda data: data.series().select("absent"))
    monkeypatch.setitem(exports.CHART_DATASETS, "02_monthly_revenue", broken_spec)
    path_args = [
        "--input",
        str(tmp_path / "sales.csv"),
        "--output",
        str(tmp_path / "out"),
    ]
    assert (
        cli.main(
            ["run", *path_args, "--header", "unit_price=Price = net", "--multiline"]
        )
        == 1
    )
    captured = capsys.readouterr()
    assert '"fact_sales_line","row_count":9,"amount":225.0' in captured.out
    assert "failed reports: 02_monthly_revenue" in captured.err
    output_store = TableStore(spark, str(tmp_path / "out" / "warehouse"))
    (failed_row,) = (
        output_store.read(full_run.REPORT_STATUSES)
        .filter("error IS NOT NULL")
        .collect()
    )
    assert failed_row.report == "02_monthly_revenue" and "absent" in failed_row.error
    failures_df = (
        output_store.read(full_run.RUN_REPORT)
        .filter("detail = 'failed'")
        .select("measure", "figure")
    )
    assert collect_tuples(failures_df) == [("02_monthly_revenue", None)]


def test_status_command_returns_stored_run_report(command, totals):
    report = {(row.pop("step"), row.pop("measure")): row for row in command("status")}
    assert list(report["load", "total_rows_loaded"].values()) == [9, None, None, None]
    assert report["load", "date_range"]["detail"] == "2010-12-30 → 2011-01-07"
    assert report["forecast", "forecast_start"]["detail"] == "2011-01-08"
    for name, row_count, _ in totals:
        if name in (mining.ITEMSETS, mining.RULES):
            assert report["rules", name]["figure"] == row_count
    assert [
        row["detail"] for (step, _), row in report.items() if step == "reports"
    ] == ["ok"] * 7
    segments = [
        report["segments", name]
        for name in ("Champions", "Loyal Customers", "At Risk", "Lost")
    ]
    assert [
        sum(row[column] for row in segments) for column in ("customers", "revenue")
    ] == [5, 225]
    avg_spend = [row["revenue"] / row["customers"] for row in segments]
    assert avg_spend == sorted(avg_spend, reverse=True)


def test_unused_command_lists_replaced_folders(command, tables):
    (replaced_folder,) = tables.folders(mining.FORECAST)
    tables.replace(mining.FORECAST, tables.read(mining.FORECAST))
    unused_folders = {
        record["folder"].removeprefix(f"{tables.root}/") for record in command("unused")
    }
    assert replaced_folder in unused_folders and unused_folders.isdisjoint(
        tables.folders(mining.FORECAST)
    )


def test_date_filter_uses_pushdown_and_partition_pruning(spark, tables, sales, capsys):
    january_df = sales.lines.filter("full_date >= '2011-01-01'")
    january_df.explain("formatted")
    assert "GreaterThanOrEqual(full_date,2011-01-01)" in capsys.readouterr().out
    assert measure_row_metrics(spark, january_df.collect).read == 4
    period_df = warehouse.read_star_sales(tables, first=date(2011, 1, 3)).lines
    assert period_df.count() == 3 and all(
        "=201101/" in path for path in period_df.inputFiles()
    )
