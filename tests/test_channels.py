"""Tests for incrementally loading synthetic CSV exports into a persisted star schema."""

from datetime import date

import pytest

from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    measure_max_task_shuffle_rows,
    create_valid_sales_df,
    create_input_df,
    make_invoice_line,
    generate_stored_sales,
    collect_tuples,
)
from tillhouse import cli
from tillhouse.operators.star import DIM_DATE, KEY_COUNTS, PRODUCT
from tillhouse.plans import channels, warehouse
from tillhouse.sources.store import TableStore

HISTORY = [
    make_invoice_line("1", "A", 2, "5", customer=9),
    make_invoice_line("2", None, 1, "3", customer=8),
]
FEBRUARY_CSV = f"""{CSV_HEADER}
1,A,RENAMED,1,2024-02-01,5,9,Spain
3,,X,1,2024-01-01,2,9,
4,B,B,1,2024-02-01,7,5,
""".encode()
EXPORT_FILES = [
    ("b.csv", FEBRUARY_CSV),
    ("c.csv", FEBRUARY_CSV),
    ("d.csv", CSV_HEADER.removesuffix(",Country").encode()),
]
PURCHASES = [
    ("9", 1, "United Kingdom", 1, 10, 2, 7, 2, date(2024, 2, 1)),
    ("8", 2, "United Kingdom", 1, 3, 0, 0, 1, date(2024, 1, 1)),
    ("5", 3, None, 0, 0, 1, 7, 1, date(2024, 2, 1)),
]


def test_add_exports_is_idempotent_after_interruption_and_redelivery(
    spark, store, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    exports_df = create_input_df(spark, "export_files", EXPORT_FILES)
    warehouse.store_star(store, create_valid_sales_df(spark, HISTORY), channels.HISTORY)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(channels, "write_facts", raise_interrupted)
        channels.add_exports(store, exports_df)

    store = TableStore(spark, store.root)
    expected_manifest = [
        ("b.csv", None, []),
        ("c.csv", "b.csv", None),
        ("d.csv", None, ["Country"]),
    ]
    assert_same_rows(channels.add_exports(store, exports_df), expected_manifest)
    redelivered_df = create_input_df(
        spark, "export_files", [*EXPORT_FILES, ("a.csv", FEBRUARY_CSV)]
    )
    assert collect_tuples(channels.add_exports(store, redelivered_df)) == [
        ("a.csv", "b.csv", None)
    ]

    assert_same_rows(channels.summarize_purchases_by_channel(store), PURCHASES)
    assert_same_rows(
        store.read(PRODUCT.table), [(1, "A", "A"), (2, None, "None"), (3, "B", "B")]
    )
    assert_same_rows(
        store.read(DIM_DATE).select("date_key"), [(20240101,), (20240201,)]
    )
    assert_same_rows(
        warehouse.read_flat_sales(store).groupBy("channel").count(),
        [("history", 2), ("export", 3)],
    )
    key_counts_df = store.read(KEY_COUNTS).filter("key_column = 'customer_key'")
    assert_same_rows(
        key_counts_df.select("key", "line_count"), [(1, 3), (2, 1), (3, 1)]
    )


def test_cli_reingests_exports_after_warehouse_reload(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "warehouse"))
    warehouse.store_star(store, create_valid_sales_df(spark, HISTORY))
    channels.add_exports(store, create_input_df(spark, "export_files", EXPORT_FILES))
    warehouse.store_star(store, create_valid_sales_df(spark, HISTORY))
    (tmp_path / "b.csv").write_bytes(FEBRUARY_CSV)
    assert (
        cli.main(
            [
                "add-exports",
                "--input",
                str(tmp_path / "b.csv"),
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert_same_rows(
        channels.summarize_purchases_by_channel(TableStore(spark, store.root)),
        PURCHASES,
    )


def test_purchase_summary_bounds_shuffle_rows_per_task(cramped_spark, tmp_path):
    store = TableStore(cramped_spark, str(tmp_path))
    sales_df = generate_stored_sales(
        cramped_spark,
        100_000,
        stock_code="string(id % 1000)",
        customer_id="id div 1000",
    )
    warehouse.store_star(store, sales_df, channels.HISTORY)
    expected = [
        (str(i), i + 1, "Spain", 1000, 1000, 0, 0, 1000, date(2024, 1, 1))
        for i in range(100)
    ]

    def run_and_verify():
        assert_same_rows(channels.summarize_purchases_by_channel(store), expected)

    assert measure_max_task_shuffle_rows(cramped_spark, run_and_verify) < 10_000
