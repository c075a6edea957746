"""Tests for cohort retention across a year boundary, using hand-calculated expected values."""

from tests.support import assert_same_rows, make_invoice_line, create_line_sales
from tillhouse.operators.cohorts import compute_cohort_retention


def test_cohorts_use_first_purchase_date_and_include_inactive_months(wide_spark):
    lines = [
        make_invoice_line(customer=1, price="6", day="2024-02-01"),
        make_invoice_line(customer=1, price="1", day="2023-12-31 23:59"),
        make_invoice_line(customer=1, price="1", day="2023-12-31 23:59"),
        make_invoice_line(customer=2, price="2", day="2023-12-01"),
        make_invoice_line(customer=3, quantity=-1, day="2023-11-01"),
        make_invoice_line(customer=3, price="9", day="2024-01-15"),
    ]
    expected = [
        ("2023-12", 0, 2, 2, 1.0, 4, 2.0),
        ("2023-12", 1, 2, 0, 0.0, 0, 2.0),
        ("2023-12", 2, 2, 1, 0.5, 6, 5.0),
        ("2024-01", 0, 1, 1, 1.0, 9, 9.0),
        ("2024-01", 1, 1, 0, 0.0, 0, 9.0),
    ]
    assert_same_rows(
        compute_cohort_retention(create_line_sales(wide_spark, lines)), expected
    )
