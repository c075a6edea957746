"""Scalability test for ranking the top products per country and month."""

from tests.support import (
    assert_same_rows,
    measure_max_task_shuffle_rows,
    generate_stored_sales,
)
from tillhouse.operators import reports
from tillhouse.operators.sales import LineSales


def test_product_ranking_keeps_shuffle_rows_per_task_bounded(cramped_spark):
    sales_df = generate_stored_sales(
        cramped_spark,
        100_000,
        stock_code="string(id % 1000)",
        quantity="if(id % 1000 = 7, 1001, 1)",
        customer_id="id div 1000",
        country="string(id div 1000)",
    )
    expected = [
        (str(country), "2024-01", 1, "7", "MUG", 1001, 1001, 1001 / 2000)
        for country in range(100)
    ]

    def check_ranking():
        assert_same_rows(
            reports.top_products_by_country_month(LineSales(sales_df), 1), expected
        )

    assert measure_max_task_shuffle_rows(cramped_spark, check_ranking) < 10_000
