import numpy as np
import pytest

from tests.support import collect_tuples, run_duckdb_sql
from tillhouse.operators import sketches
from tillhouse.operators.sales import LineSales
from tillhouse.queries import customers_sql, estimates, estimates_sql


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def test_approx_counts_are_within_tolerance_at_every_grouping_level(spark, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in run_duckdb_sql(data_dir, estimates_sql.EXACT_ORDER_COUNTS)[1]
    }
    estimated = {
        row[:3]: row[3:]
        for row in collect_tuples(estimates.approx_order_counts(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for group, (revenue, *counts) in estimated.items():
        assert revenue == pytest.approx(exact[group][0], rel=1e-12)
        assert counts == pytest.approx(exact[group][1:], rel=0.05, abs=2)


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    columns, customers = run_duckdb_sql(data_dir, customers_sql.RFM_SCORES)
    boundaries = collect_tuples(estimates.approx_rfm_quartiles(spark, data_dir))
    assert len(boundaries) == 9
    for metric, quartile, boundary in boundaries:
        values = np.array([row[columns.index(metric)] for row in customers])
        rank_tolerance = 0.001 * len(values) + 1
        assert (values < boundary - 1e-9).sum() <= quartile / 4 * len(
            values
        ) + rank_tolerance
        assert (values <= boundary + 1e-9).sum() >= quartile / 4 * len(
            values
        ) - rank_tolerance


@pytest.mark.parametrize("placement", ["id < 200", "id >= 99800", "id % 500 = 0"])
def test_finds_product_at_frequency_threshold_regardless_of_row_distribution(
    spark, placement
):
    lines_df = spark.range(0, 100_000, 1, 5).selectExpr(
        f"if({placement}, 'HOT', string(id)) AS stock_code",
        *(
            f"1 AS {name}"
            for name in (
                "invoice_no",
                "full_date",
                "customer_id",
                "quantity",
                "line_revenue",
            )
        ),
    )
    assert collect_tuples(sketches.frequent_products(LineSales(lines_df))) == [
        ("HOT", 200)
    ]
