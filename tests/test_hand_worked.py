"""Query tests on small synthetic inputs, with hand-calculated expected results."""

import json
from datetime import date, timedelta

import pytest

from tests.support import (
    assert_same_rows,
    make_basket_lines,
    make_invoice_line,
    write_tables,
)
from tillhouse.queries import baskets, customers, forecasts, ingest, revenue, warehouse

UK = "United Kingdom"


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, lines, **tables):
        return query(spark, write_tables(tmp_path, invoice_lines=lines, **tables))

    return run_query


def make_rule_file(*rules):
    records = [
        dict(zip(("antecedents", "consequents", "confidence"), rule)) for rule in rules
    ]
    return [("rules.json", json.dumps(records))]


def test_dropped_line_is_attributed_to_first_failed_rule(answer):
    lines = [
        make_invoice_line(quantity=-2, price="3", customer=None),
        make_invoice_line(quantity=None, price=None),
        make_invoice_line(quantity=4, price="-1", customer=None),
        make_invoice_line(price="5", customer=None, description=None),
        make_invoice_line(price="6", description=None, day=None),
        make_invoice_line(price="7", day=None),
        *[make_invoice_line(price="8", description="", day="2024-02-29")] * 2,
    ]
    expected = [
        ("2024-01", "return", 1, -6),
        ("2024-01", "no_quantity", 1, 0),
        ("2024-01", "no_price", 1, -4),
        ("2024-01", "no_customer", 1, 5),
        (None, "no_description", 1, 6),
        (None, "no_date", 1, 7),
        ("2024-02", "sale", 2, 16),
    ]
    assert_same_rows(answer(ingest.cleaning_loss_by_month, lines), expected)


def test_duplicates_match_on_all_columns_with_null_safe_equality(answer):
    duplicate = make_invoice_line(None, quantity=2, price="1.5")
    near_duplicates = [
        {**duplicate, "country": "united kingdom"},
        make_invoice_line(None, quantity=2, price="1.5", day="2024-01-01 00:00:01"),
    ]
    lines = [
        make_invoice_line(quantity=-1),
        make_invoice_line(quantity=-1),
        duplicate,
        *near_duplicates,
        duplicate,
        duplicate,
    ]
    assert_same_rows(
        answer(ingest.repeated_sale_lines, lines), [(2, None, "A", "1", 3, 6)]
    )


def test_dimension_conflicts_use_first_sale_as_baseline(answer):
    lines = [
        make_invoice_line(quantity=-1, country="Spain", description="RETURNED"),
        make_invoice_line(day="2024-05-01"),
        make_invoice_line(price="2", day="2024-03-01", country=None),
        make_invoice_line(price="3", day="2024-02-01", country=None, description="A "),
    ]
    expected = [
        ("customer", "1", None, UK, 2, 5.0, date(2024, 2, 1), date(2024, 3, 1)),
        ("product", "A", "A ", "A", 1, 3.0, date(2024, 2, 1), date(2024, 2, 1)),
    ]
    assert_same_rows(answer(warehouse.first_seen_conflicts, lines), expected)


def test_top_ten_product_shares_use_total_market_revenue(answer):
    lines = [make_invoice_line(code=code) for code in [None, *"JIHGFEDCBA"]]
    lines += [
        make_invoice_line(code="J", quantity=9, country="Peru"),
        make_invoice_line(customer=2, day="2024-02-01", country=None),
    ]
    expected = [
        (UK, "2024-01", rank, code, code, 1.0, 1, 0.05)
        for rank, code in enumerate("ABCDEFGHI", 2)
    ]
    expected += [
        (UK, "2024-01", 1, "J", "J", 10.0, 10, 0.5),
        (None, "2024-02", 1, "A", "A", 1.0, 1, 1.0),
    ]
    assert_same_rows(answer(revenue.top_products_by_country_month, lines), expected)


def test_rfm_quartiles_are_computed_per_country(answer):
    lines = [
        make_invoice_line(customer=customer_id, price=price, day=f"2024-01-0{price}")
        for customer_id, price in [(9, "1"), (10, "2"), (11, "3")]
    ]
    lines += [
        make_invoice_line(customer=5, price="99", day="2024-01-09", country="Peru")
    ]
    expected = [
        ("9", UK, 9, 1, 1.0, 1, 4, 1, 6),
        ("10", UK, 8, 1, 2.0, 3, 1, 2, 6),
        ("11", UK, 7, 1, 3.0, 4, 2, 4, 10),
        ("5", "Peru", 1, 1, 99.0, 4, 1, 1, 6),
    ]
    assert_same_rows(answer(customers.rfm_scores_by_country, lines), expected)


def test_sale_on_ninety_day_cutoff_belongs_to_earlier_period(answer):
    lines = [
        make_invoice_line(customer=1, price="5", day="2024-01-01"),
        make_invoice_line(customer=2, price="7", day="2024-01-02"),
        make_invoice_line(customer=1, price="4", day="2024-03-31"),
    ]
    assert_same_rows(
        answer(customers.rfm_score_migration, lines),
        [(6, 12, 1, 4.0), (None, 3, 1, 7.0)],
    )


def test_snapshots_skip_months_without_sales_and_carry_forward_inactive_customers(
    answer,
):
    lines = [
        make_invoice_line(customer=2, price="4", day="2024-03-31"),
        make_invoice_line(day="2024-01-31"),
        make_invoice_line(price="2"),
    ]
    expected = [
        (date(2024, 2, 1), "1", 1, 2, 3.0),
        (date(2024, 4, 1), "1", 61, 2, 3.0),
        (date(2024, 4, 1), "2", 1, 1, 4.0),
    ]
    assert_same_rows(answer(customers.monthly_rfm_snapshots, lines), expected)


def test_monthly_revenue_groups_unlabeled_customers_into_null_segment(answer):
    lines = [
        make_invoice_line("a"),
        make_invoice_line("a", customer=2),
        make_invoice_line(None),
        make_invoice_line(None, price="9", customer=3),
    ]
    result_df = answer(
        customers.segment_monthly_revenue,
        lines,
        segment_labels=[(1, "Lost"), (2, "Lost"), (4, "X")],
    )
    assert_same_rows(
        result_df,
        [("2024-01", "Lost", 3.0, 1, 2, 0.25), ("2024-01", None, 9.0, 0, 1, 0.75)],
    )


def test_country_rule_requires_ten_baskets_in_that_country(answer):
    lines = make_basket_lines(
        ["AB"] * 10 + ["A"] * 30 + ["C"] * 10
    ) + make_basket_lines(["AB"] * 9, customer=2, country="Peru")
    assert_same_rows(
        answer(baskets.rules_by_country, lines),
        [(UK, ["B"], ["A"], 10, 0.2, 1.0, 1.25)],
    )


def test_published_rules_are_evaluated_as_itemsets(answer):
    rules = make_rule_file(
        (["B", "A", "A"], ["C"]),
        (["A", "B", None], ["C"]),
        (["A"], ["Z"]),
        (["Z"], ["A"]),
        ([], ["A"]),
    )
    expected = [
        (["A", "B"], ["C"], 1, 0.25, 0.5, 1.0, True),
        (["A"], ["Z"], 0, 0.0, 0.0, None, False),
        (["Z"], ["A"], 0, 0.0, None, None, False),
    ]
    lines = make_basket_lines(["ABC", "AB", "A", "C"])
    assert_same_rows(
        answer(baskets.recheck_stored_rules, lines, rule_files=rules), expected
    )


def test_recommendations_use_highest_confidence_rule_per_unpurchased_item(answer):
    rules = make_rule_file(
        (["A", "B"], ["X"], 0.9),
        (["A"], ["B", "Z", "Y", "X", "W"], 0.4),
        (["A"], ["V"], None),
    )
    lines = [
        make_invoice_line("1", "A"),
        make_invoice_line("2", "B"),
        make_invoice_line("3", "A", customer=2),
        make_invoice_line("4", "B", customer=3),
    ]
    expected = [("1", 1, "X", 0.9), ("1", 2, "W", 0.4), ("1", 3, "Y", 0.4)]
    expected += [("2", 1, "B", 0.4), ("2", 2, "W", 0.4), ("2", 3, "X", 0.4)]
    assert_same_rows(
        answer(baskets.recommend_from_rules, lines, rule_files=rules), expected
    )


def test_basket_date_is_earliest_sale_date(answer):
    lines = [
        make_invoice_line("1", "A"),
        make_invoice_line("1", "B", day="2024-03-31"),
        make_invoice_line("2", "A"),
        make_invoice_line("3", "A", day="2024-01-02"),
    ]
    expected = [(["A"], ["B"], 0.5, 0.5, 0.0, 0.0), (["B"], ["A"], 0.5, 1.0, 0.0, None)]
    assert_same_rows(answer(baskets.validate_rules_on_later_sales, lines), expected)


def test_forecast_uses_per_country_trend_and_last_sale_date(answer):
    lines = [
        make_invoice_line(price="10"),
        make_invoice_line(price="7", day="2024-01-20"),
        make_invoice_line(price="5", customer=2, country=None),
    ]
    expected = [
        (UK, h, date(2024, 1, 20) + timedelta(h), 7.0 - 3 * h) for h in range(1, 31)
    ]
    expected += [(None, h, date(2024, 1, 1) + timedelta(h), 5.0) for h in range(1, 31)]
    assert_same_rows(answer(forecasts.forecast_by_country, lines), expected)


def test_backtest_treats_days_without_sales_as_zero_revenue(answer):
    # The flat forecast of 2 is 2 too high on 29 days, and 28 too low on the thirtieth.
    lines = [
        make_invoice_line(price="2", day="2024-01-31"),
        make_invoice_line(price="30", day="2024-03-01"),
    ]
    expected = [(date(2024, 1, 31), 1, 1.0, 86 / 30, 30**0.5)]
    assert_same_rows(answer(forecasts.backtest_revenue_forecast, lines), expected)


def test_downsampled_timeline_is_fitted_on_full_series(answer):
    lines = [
        make_invoice_line(price=str(n), day=date(2024, 1, 2 * n)) for n in range(1, 6)
    ]
    expected = [
        (0, date(2024, 1, 2), 1.0, "actual"),
        (1, date(2024, 1, 8), 4.0, "actual"),
    ]
    expected += [
        (h + 1, date(2024, 1, 10) + timedelta(h), 5.0 + h, "forecast")
        for h in range(1, 31)
    ]
    assert_same_rows(answer(forecasts.thinned_forecast_timeline, lines), expected)
