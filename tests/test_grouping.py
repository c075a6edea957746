"""Tests for aggregation over high-cardinality keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import assert_same_rows, collect_tuples, measure_row_metrics
from tillhouse.cluster.grouping import aggregate_high_cardinality


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_is_partially_aggregated_before_shuffle(spark, hot_key):
    skewed_df = spark.range(0, 200_000, 1, 4).selectExpr(
        f"if(id % 100 = 0, id div 200, {hot_key}) AS key", "id"
    )
    expected = collect_tuples(skewed_df.groupBy("key").agg(F.sum("id")))
    metrics = measure_row_metrics(
        spark,
        lambda: assert_same_rows(
            aggregate_high_cardinality(skewed_df, ["key"], F.sum("id")), expected
        ),
    )
    assert metrics.shuffled < 2100


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_tuples(aggregate_high_cardinality(spark.range(0), ["id"], count("*")))
        == []
    )
