"""High-cardinality aggregations that keep task size bounded as the input grows."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, xxhash64

from tillhouse.cluster.distribution import get_shuffle_partitions

#: Approximate maximum number of rows that one task groups or sorts.
TASK_ROWS = 500_000
_SAMPLE_FRACTION = 0.001
_MIN_HOT_KEY_SAMPLES = 10
_MAX_HOT_KEYS = 1000


def estimate_partition_count(spark: SparkSession, row_count: float) -> int:
    """Return a partition count that uses every core and limits partitions to about ``TASK_ROWS`` rows."""
    return max(get_shuffle_partitions(spark), ceil(row_count / TASK_ROWS))


def aggregate_high_cardinality(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(*group_cols).agg(*aggregates)``, optimized for high-cardinality keys.

    Map-side aggregation saves little for such keys and holds a whole input partition in memory, so
    the data is first repartitioned according to its row count. Only hot keys, which would fill much
    of a task, are aggregated map-side. As in Spark's range partitioning, sampling affects only the
    partitioning, never the result. It costs one pass over ``df``, and hot keys cost another.
    """
    key_hash = xxhash64(*group_cols)
    # The rollup adds the grand total, under a null key.
    sample_counts_df = (
        df.select(*group_cols)
        .sample(_SAMPLE_FRACTION, 0)
        .select(key_hash.alias("key"))
        .rollup("key")
        .count()
    )
    top_key_counts = dict(
        sample_counts_df.orderBy(desc("count"), "key").take(_MAX_HOT_KEYS + 1)
    )
    sample_size = top_key_counts.pop(None, 0)
    num_partitions = estimate_partition_count(
        df.sparkSession, sample_size / _SAMPLE_FRACTION
    )
    hot_keys = [
        key
        for key, count in top_key_counts.items()
        if count >= max(sample_size / num_partitions / 2, _MIN_HOT_KEY_SAMPLES)
    ]
    if not hot_keys:
        return (
            df.repartition(num_partitions, *group_cols)
            .groupBy(*group_cols)
            .agg(*aggregates)
        )
    is_hot_key = key_hash.isin(hot_keys)
    non_skewed_df = (
        df.filter(~is_hot_key)
        .repartition(num_partitions, *group_cols)
        .groupBy(*group_cols)
        .agg(*aggregates)
    )
    return non_skewed_df.union(
        df.filter(is_hot_key).groupBy(*group_cols).agg(*aggregates)
    )
