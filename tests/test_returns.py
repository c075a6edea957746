"""Tests for matching returns to sales, using hand-calculated expected values."""

from tests.support import assert_same_rows, create_input_df, make_invoice_line
from tillhouse.operators.returns import match_returns


def test_returns_are_credited_against_latest_sale_only(spark):
    lines = [
        make_invoice_line(quantity=9, price="1", day="2024-01-01 23:00"),
        make_invoice_line(quantity=5, price="2", day="2024-01-01 23:00"),
        make_invoice_line(quantity=-4, day="2024-01-03"),
        make_invoice_line(quantity=-3, price=None, day="2024-01-02 00:01"),
        make_invoice_line(quantity=-1, day="2024-01-03"),
        make_invoice_line(quantity=-(2**31), day="2024-02-01"),
        make_invoice_line(quantity=2, price="7", day="2024-02-01"),
        make_invoice_line(quantity=8, price="0", day="2024-02-01"),
        make_invoice_line(quantity=-1, day="2023-12-31"),
        make_invoice_line(quantity=-1, day=None),
        make_invoice_line(quantity=-1, customer=2, day="2024-03-01"),
        make_invoice_line(code=None),
        make_invoice_line(code=None, quantity=-1),
    ]
    matched = [
        (3, 3, 1, 1, 3, 6),
        (2, 4, 1, 2, 2, 4),
        (4, 1, 1, 2, 0, 0),
        (5, 2**31, 6, 0, 2, 14),
    ]
    unmatched = [(src_order, 1, None, None, 0, 0) for src_order in (8, 9, 10, 12)]
    assert_same_rows(
        match_returns(create_input_df(spark, "invoice_lines", lines)),
        matched + unmatched,
    )


def test_returns_for_one_sale_are_matched_across_partitions(wide_spark):
    lines = [make_invoice_line(quantity=1001), *[make_invoice_line(quantity=-2)] * 900]
    credits_df = match_returns(
        create_input_df(wide_spark, "invoice_lines", lines).repartition(4)
    )
    expected = [
        (src_order, 0, units)
        for src_order, units in enumerate([2] * 500 + [1] + [0] * 399, 1)
    ]
    assert_same_rows(
        credits_df.select("src_order", "sale_src_order", "credited_units"), expected
    )
