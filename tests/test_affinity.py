import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import (
    assert_same_rows,
    make_basket_lines,
    measure_max_task_shuffle_rows,
    generate_stored_sales,
    collect_tuples,
    run_duckdb_sql,
    create_line_sales,
    measure_row_metrics,
    write_tables,
)
from tillhouse.cluster.scratch import stage
from tillhouse.operators import affinity
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import count_cooccurrences
from tillhouse.operators.large_baskets import ConnectivitySelector, TopKSelector
from tillhouse.operators.sales import LineSales
from tillhouse.queries import baskets_sql
from tillhouse.sources.tables import create_local_dataframe


def count_baskets_per_item(items_df):
    return stage(items_df.groupBy("item_id").count().toDF("item_id", "holders"))


def generate_mixed_baskets(seed, num_large):
    """Generate many small baskets plus overlapping large ones that include items absent from the small ones."""
    rng = random.Random(seed)
    items = [f"ITEM {i}" for i in range(150)]
    small_baskets = [
        rng.sample(items[start : start + 4], 2)
        for start in rng.choices(range(0, 90, 3), k=500)
    ]
    large_sizes = rng.choices(range(13, 90 if num_large <= 20 else 19), k=num_large)
    return small_baskets + [rng.sample(items[60:], size) for size in large_sizes]


@pytest.mark.parametrize(
    "large, tile_size", [(9, 8), (9, 25), (20, 8), (80, 8), (80, 12)]
)
@pytest.mark.parametrize(
    "operator, sql",
    [
        pytest.param(
            affinity.bought_together, baskets_sql.BOUGHT_TOGETHER, id="companions"
        ),
        pytest.param(
            affinity.affinity_groups, baskets_sql.AFFINITY_GROUPS, id="groups"
        ),
    ],
)
def test_large_basket_results_match_all_pairs_reference(
    spark, tmp_path, operator, sql, large, tile_size
):
    lines = make_basket_lines(generate_mixed_baskets(large, large))
    _, expected = run_duckdb_sql(write_tables(tmp_path, invoice_lines=lines), sql)
    assert_same_rows(
        operator(create_line_sales(spark, lines), tile_size=tile_size), expected
    )


def test_infrequent_item_pair_counts_are_exact_across_many_large_baskets(spark):
    rng = random.Random(0)
    baskets = [rng.sample(range(start, start + 16), 13) for start in range(0, 600, 4)]
    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    items_df = create_local_dataframe(spark, rows, "invoice_no string, item_id bigint")
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [(*pair, count) for pair, count in pair_counts.items() if count >= 3]
    assert_same_rows(
        count_cooccurrences(
            items_df, count_baskets_per_item(items_df), 3, TopKSelector(16), tile_size=8
        ),
        expected,
    )


def test_full_catalogue_invoices_avoid_pair_explosion(spark):
    num_items = 50_000
    items_df = spark.range(3 * num_items).selectExpr(
        "string(id % 3) AS invoice_no", "id div 3 AS item_id"
    )
    pairs_df = stage(
        count_cooccurrences(
            items_df, count_baskets_per_item(items_df), 2, TopKSelector(1)
        )
    )
    assert collect_tuples(
        pairs_df.filter("low = 0").groupBy("low", "freq").count()
    ) == [(0, 3, num_items - 1)]
    assert pairs_df.count() < 20 * num_items


@pytest.mark.parametrize(
    "selection", [TopKSelector(5), ConnectivitySelector(10**6, 0.3, 5)]
)
def test_overlapping_basket_shuffle_scales_linearly_with_catalogue_size(
    spark, selection
):
    def measure_shuffle(num_items):
        grid_df = spark.range(80 * num_items).filter("hash(id) % 2 = 0")
        items_df = stage(
            grid_df.selectExpr("string(id % 80) AS invoice_no", "id div 80 AS item_id")
        )
        return measure_row_metrics(
            spark,
            lambda: count_cooccurrences(
                items_df, count_baskets_per_item(items_df), 2, selection, 100
            ).count(),
        )

    assert (
        measure_shuffle(2000).shuffled < 2.3 * measure_shuffle(1000).shuffled < 400_000
    )


def test_bought_together_bounds_shuffle_rows_per_task(cramped_spark):
    item_expr = "string(id % 1000)"
    sales_df = generate_stored_sales(
        cramped_spark,
        100_000,
        invoice_no="string(id div 2)",
        stock_code=item_expr,
        description=item_expr,
    )
    expected = [
        (str(item_id), 1, str(item_id ^ 1), 100, 1.0, 500.0) for item_id in range(1000)
    ]

    def run_and_verify():
        assert_same_rows(affinity.bought_together(LineSales(sales_df)), expected)

    assert measure_max_task_shuffle_rows(cramped_spark, run_and_verify) < 10_000


@pytest.mark.parametrize("edges_per_block", [3, 10_000])
def test_finds_connected_components_of_chain_star_and_pair(spark, edges_per_block):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_block)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-7, 2**62)]
    )
    random.Random(0).shuffle(edges)
    components_df = connected_components(
        create_local_dataframe(session, edges, "low long, high long"), 1
    )
    nodes_by_component = {}
    for node, component in components_df.collect():
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {-7, 2**62},
        set(range(1000, 1100)),
        set(range(301)),
    ]
