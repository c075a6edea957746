from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    create_valid_sales_df,
    create_input_df,
    make_invoice_line,
    collect_tuples,
    update,
)
from tillhouse.cluster import files
from tillhouse.operators import reports
from tillhouse.operators.forecast import build_revenue_series
from tillhouse.operators.sales import LineSales
from tillhouse.plans import incremental
from tillhouse.plans.incremental import SALES
from tillhouse.plans.mining import DAILY_REVENUE
from tillhouse.sources.store import TableStore

HISTORY = [
    make_invoice_line("kept", day="2024-01-10"),
    make_invoice_line("moved", price="2", day="2024-02-10"),
    make_invoice_line("voided", price="4", day="2024-03-10"),
    make_invoice_line(None, price="8", day="2024-03-10"),
]
EARLY_UPDATES = [
    update(10, "2025-01-01", "moved", price="16", day="2024-05-10"),
    update(11, "2025-01-01", "voided", price="32", day="2024-03-10"),
]
LATE_UPDATES = [
    update(20, "2025-01-02", "moved", price="2", day="2024-04-10"),
    update(21, "2025-01-02", "voided", quantity=0),
    update(22, "2025-01-02", None, price="64", day="2024-03-10"),
    update(22, "2025-01-02", None, price="64", day="2024-03-10"),
]
EXPECTED_MERGED = [("history", 0), ("history", 3), ("update", 20), ("update", 22)]


def create_updates_df(spark, rows):
    return create_input_df(spark, "invoice_updates", rows)


@pytest.mark.parametrize(
    "deliveries",
    [[EARLY_UPDATES, LATE_UPDATES], [LATE_UPDATES, EARLY_UPDATES, LATE_UPDATES]],
)
def test_merge_handles_out_of_order_and_replayed_batches(spark, store, deliveries):
    incremental.store_sales(store, create_valid_sales_df(spark, HISTORY))
    january_partition = store.folders(SALES)[0]
    for batch in deliveries:
        incremental.merge_updates(store, create_updates_df(spark, batch))
    assert_same_rows(store.read(SALES).select("origin", "source_id"), EXPECTED_MERGED)
    assert january_partition in store.folders(SALES)


def test_interrupted_merge_leaves_table_unchanged_until_rerun(
    spark, store, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    incremental.store_sales(store, create_valid_sales_df(spark, HISTORY))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_whole", interrupt)
        incremental.merge_updates(store, create_updates_df(spark, LATE_UPDATES))
    reopened_store = TableStore(spark, store.root)
    assert reopened_store.read(SALES).filter("origin = 'history'").count() == len(
        HISTORY
    )
    incremental.merge_updates(reopened_store, create_updates_df(spark, LATE_UPDATES))
    assert_same_rows(
        reopened_store.read(SALES).select("origin", "source_id"), EXPECTED_MERGED
    )


def test_new_dimension_members_get_next_surrogate_keys_only_once(spark, store):
    incremental.store_dimensions(
        store, create_valid_sales_df(spark, [make_invoice_line(code=None, customer=5)])
    )
    updates = [
        update(1, "2025-01-02", code=None, customer=6, country="Peru"),
        update(2, "2025-01-01", code="B", customer=7, country=None),
        update(3, "2025-01-01", code="B", customer=5, country="Chile"),
        update(4, "2025-01-01", code="C", customer=8, quantity=-1),
    ]
    expected_members = [
        ("customer", 1, "5", "United Kingdom"),
        ("customer", 2, "7", None),
        ("customer", 3, "6", "Peru"),
        ("product", 1, None, "None"),
        ("product", 2, "B", "B"),
    ]
    first_run_df, second_run_df = (
        incremental.add_new_members(store, create_updates_df(spark, updates))
        for _ in range(2)
    )
    assert_same_rows(
        first_run_df, [(*member, member[1] > 1) for member in expected_members]
    )
    assert_same_rows(second_run_df, [(*member, False) for member in expected_members])


def test_reports_reflect_applied_updates(spark, store):
    history_df = create_valid_sales_df(spark, HISTORY)
    incremental.store_dimensions(store, history_df)
    incremental.store_sales(store, history_df)
    new_customer_update = update(
        30, "2025-01-03", "new", code=None, price="150", customer=2, country="Peru"
    )
    incremental.apply_updates(
        store, create_updates_df(spark, [*LATE_UPDATES, new_customer_update])
    )
    sales = incremental.read_updated_sales(store)
    assert collect_tuples(reports.top_products(sales)) == [
        (1, None, "None", 150, 1),
        (2, "A", "A", 75, 4),
    ]
    expected_countries = [(1, "Peru", 150, 1, 100), (2, "United Kingdom", 75, 2, 50)]
    assert collect_tuples(reports.revenue_by_country(sales)) == expected_countries


def test_daily_revenue_refresh_handles_cumulative_updates(spark, store):
    sales_df = create_valid_sales_df(spark, HISTORY)
    store.replace(DAILY_REVENUE, build_revenue_series(LineSales(sales_df)))
    for batch in (
        EARLY_UPDATES,
        EARLY_UPDATES + LATE_UPDATES,
        EARLY_UPDATES + LATE_UPDATES,
    ):
        report_df = incremental.refresh_daily_revenue(
            store, sales_df, create_updates_df(spark, batch)
        )
    assert collect_tuples(report_df.select("status").distinct()) == [("same",)]
    expected = [
        (date(2024, 1, 10), 0, 1),
        (date(2024, 3, 10), 1, 72),
        (date(2024, 4, 10), 2, 2),
    ]
    assert sorted(collect_tuples(store.read(DAILY_REVENUE))) == expected
