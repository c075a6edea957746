"""Tests for detecting duplicate sales lines in large datasets."""

from tests.support import (
    assert_same_rows,
    measure_max_task_shuffle_rows,
    generate_stored_sales,
)
from tillhouse.operators import quality


def test_shuffle_rows_per_task_are_bounded_for_large_skewed_input(cramped_spark):
    sales_df = generate_stored_sales(
        cramped_spark, 150_000, invoice_no="string(greatest(least(id, 100000), 1))"
    )
    expected = [(0, "1", "A", "1", 2, 1), (100_000, "100000", "A", "1", 50_000, 49_999)]

    def check_duplicates():
        assert_same_rows(quality.find_duplicate_sales(sales_df), expected)

    assert measure_max_task_shuffle_rows(cramped_spark, check_duplicates) < 10_000
