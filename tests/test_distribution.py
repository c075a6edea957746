"""Tests for skewed joins, distributed ordering and physical query plans."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, xxhash64

from tests.support import (
    assert_same_rows,
    measure_max_task_shuffle_rows,
    recorded_plans,
    collect_tuples,
    measure_row_metrics,
)
from tillhouse.cluster.distribution import even_lookup, lookup
from tillhouse.cluster.scratch import materialize, stage
from tillhouse.operators.ordering import (
    hash_sample,
    with_running_totals,
    top_n,
    with_row_number,
    with_ranks,
)
from tillhouse.queries import baskets, revenue, warehouse


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("session_name", ["spark", "wide_spark"])
def test_lookup_matches_null_safe_join(request, session_name, how):
    session = request.getfixturevalue(session_name)
    fact_df = session.range(200).selectExpr(
        "id", "nullif(if(id < 100, 1, id % 9), 3) AS key"
    )
    dim_df = session.range(6).selectExpr("nullif(id, 3) AS key", "id * 10 AS value")
    expected_df = fact_df.join(dim_df, fact_df.key.eqNullSafe(dim_df.key), how).drop(
        dim_df.key
    )
    joined_df = lookup(fact_df, dim_df, ["key"], how)
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == (
        session_name == "spark"
    )
    assert_same_rows(joined_df, collect_tuples(expected_df))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_with_task_row_limit_matches_null_safe_join(wide_spark, how):
    fact_df = wide_spark.range(200).selectExpr(
        "nullif(if(id < 100, 1, id % 9), 3) AS key", "id"
    )
    dim_df = wide_spark.range(6).selectExpr("nullif(id, 3) AS key", "id * 10 AS value")
    expected_df = fact_df.join(dim_df, fact_df.key.eqNullSafe(dim_df.key), how).drop(
        dim_df.key
    )
    joined_df = lookup(fact_df, dim_df, ["key"], how, task_rows=5)
    assert joined_df.columns == expected_df.columns
    assert joined_df.rdd.getNumPartitions() >= 40
    assert_same_rows(joined_df, collect_tuples(expected_df))


@pytest.mark.parametrize(
    ("how", "kept"), [("semi", range(1000)), ("anti", range(1000, 4000))]
)
def test_semi_and_anti_lookups_bound_shuffle_rows_per_task(cramped_spark, how, kept):
    cramped_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    dim_df = cramped_spark.range(2000).selectExpr("id % 1000 AS id")
    joined_df = lookup(cramped_spark.range(4000), dim_df, ["id"], how, task_rows=200)
    assert (
        measure_max_task_shuffle_rows(
            cramped_spark, lambda: assert_same_rows(joined_df, zip(kept))
        )
        < 600
    )


def test_identical_hot_key_rows_are_spread_across_partitions(wide_spark):
    fact_df = wide_spark.range(0, 6000, 1, 60).selectExpr(
        "if(id % 10 = 0, id, 7) AS key"
    )
    dim_df = wide_spark.range(6000).selectExpr("id AS key")
    partition_counts_df = (
        lookup(fact_df, dim_df, ["key"]).groupBy(spark_partition_id()).count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 3000


@pytest.mark.parametrize("partitions", [1, 5])
def test_running_totals_continue_across_range_partitions(wide_spark, partitions):
    rng = random.Random(1)
    names = rng.choices(["big", "small", None], [8, 1, 1], k=300)
    rows = [(name, position, rng.randrange(9)) for position, name in enumerate(names)]
    df = wide_spark.createDataFrame(
        rows, "name string, place int, amount int"
    ).repartition(partitions)
    measures = {"rank": lit(1), "sum": col("amount")}
    expected = []
    for name in ("big", "small", None):
        group = [row for row in rows if row[0] == name]
        running_totals = list(accumulate(amount for *_, amount in group))
        expected += [
            (*row, i + 1, running_totals[i], len(group), running_totals[-1])
            for i, row in enumerate(group)
        ]
    assert_same_rows(
        with_running_totals(materialize(df), ["place"], measures, ["name"]), expected
    )
    expected_ranks = [(*row[:4], row[5]) for row in expected]
    assert_same_rows(
        with_ranks(materialize(df), ["place"], "rank", ["name"]), expected_ranks
    )


def test_with_row_number_shuffles_rows_once(spark):
    df = materialize(spark.range(0, 50_000, 1, 4))
    assert (
        measure_row_metrics(
            spark, lambda: with_row_number(df, [desc("id")], "number").toArrow()
        ).shuffled
        < 50_100
    )


def test_hash_sample_is_exact_with_threshold_prefilter(spark):
    df = spark.range(0, 200_000, 1, 20)
    expected = collect_tuples(df.orderBy(xxhash64(lit(42), "id")).limit(5000))
    sample_df = hash_sample(df, ["id"], 5000, 42, 200_000)
    assert collect_tuples(sample_df) == expected
    assert measure_row_metrics(spark, lambda: stage(sample_df)).shuffled < 11_000
    assert collect_tuples(hash_sample(df, ["id"], 5000, 42, total=10**7)) == expected


@pytest.mark.parametrize("join", [lookup, even_lookup])
def test_large_highly_compressible_dimension_is_not_broadcast(spark, join):
    dim_df = stage(
        spark.range(300_000).selectExpr("id", "repeat('NAME ', 2000) AS description")
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        spark.range(10**9).join(dim_df, "id")
    )
    assert "Broadcast" not in get_executed_plan(
        join(spark.range(10**6), dim_df, ["id"], "left")
    )
    assert "Broadcast" in get_executed_plan(
        join(spark.range(10**6), dim_df.select("id"), ["id"], "left")
    )


@pytest.mark.parametrize(
    "limit, rows_each, broadcast",
    [("10k", 50, True), ("10k", 2, False), ("1k", 50, False), ("-1", 50, False)],
)
def test_broadcasts_dimension_moderately_over_threshold_for_large_fact_table(
    spark, limit, rows_each, broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    dim_df = session.range(1000).selectExpr(
        "id AS key", "repeat('x', 50) AS name", f"{rows_each} AS lines"
    )
    fact_df = session.range(1000 * rows_each).selectExpr("id % 1000 AS key")
    joined_df = lookup(fact_df, stage(dim_df), ["key"], counts="lines")
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == broadcast
    assert joined_df.count() == 1000 * rows_each


@pytest.mark.parametrize(
    "query, scans",
    [
        (revenue.revenue_by_country, 2),
        (baskets.build_baskets, 2),
        (warehouse.star_join, 4),
    ],
)
def test_salting_adds_no_extra_scans_when_broadcast_is_disabled(
    wide_spark, sample_dir, query, scans
):
    with recorded_plans(wide_spark) as plans:
        query(wide_spark, sample_dir).toArrow()
    assert sum("invoice_lines.parquet" in plan for plan in plans) == scans
    assert not any(
        "spark_grouping_id" in plan and "invoice_no" in plan for plan in plans
    )


def test_row_numbers_and_salted_joins_are_stable_after_shuffle_output_loss(wide_spark):
    dim_df = with_row_number(
        materialize(wide_spark.range(500).toDF("key")), [desc("key")], "number"
    )
    fact_df = wide_spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 500) AS key"
    )
    joined_df = lookup(fact_df, dim_df, ["key"])
    expected = [(row_id, key, 500 - key) for row_id, key in collect_tuples(fact_df)]
    assert_same_rows(joined_df, expected)

    spark_env = wide_spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(joined_df, expected)


def test_top_n_handles_none_zero_and_negative_limits(spark):
    assert collect_tuples(top_n(spark.range(3), [desc("id")], None)) == [
        (2, 1),
        (1, 2),
        (0, 3),
    ]
    assert collect_tuples(top_n(spark.range(3), [desc("id")], 0)) == []
    with pytest.raises(ValueError, match="negative"):
        top_n(spark.range(3), ["id"], -1)


def test_sales_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, capsys
):
    revenue.weekday_month_revenue(spark, sample_dir).explain("formatted")
    plan_details = dict(
        line.split(": ", 1)
        for line in capsys.readouterr().out.splitlines()
        if ": " in line
    )
    assert (
        "GreaterThan(quantity,0), GreaterThan(unit_price,0.0000)"
        in plan_details["PushedFilters"]
    )
    assert not any(
        name in plan_details["ReadSchema"]
        for name in ("invoice_no", "stock_code", "country")
    )


def test_rankings_apply_limit_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        revenue.top_products(spark, sample_dir)
    )
    assert "row_number(), 11, Partial" in get_executed_plan(
        revenue.top_products_by_country_month(spark, sample_dir)
    )
