"""Row numbering, running totals and top-N queries that avoid moving a large table to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tillhouse.cluster.distribution import lookup
from tillhouse.cluster.scratch import materialize

SortOrder = Sequence[Column | str]


def with_running_totals(
    df: DataFrame,
    order: SortOrder,
    values: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each value's running total as ``<name>`` and its grand total as ``<name>_total``.

    ``order`` must be a total ordering within each ``by`` group. Rows are range-partitioned in that order,
    so a large group spans many tasks. Each partition computes local running totals, offset by the sum of
    the preceding partitions. ``df`` is read twice, so it should already be materialized.
    """
    partition_window = Window.partitionBy("_range", *by)
    running_window = partition_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.sum(value).over(running_window) for name, value in values.items()
    }
    if df.rdd.getNumPartitions() <= 1:
        grand_totals = {
            f"{name}_total": F.sum(value).over(partition_window)
            for name, value in values.items()
        }
        single_partition = df.coalesce(1).withColumn("_range", spark_partition_id())
        return single_partition.withColumns(running_totals | grand_totals).drop(
            "_range"
        )

    partitioned = _partition_by_range(df, [*by, *order])
    # Repartition by id to give each range its own task; hash partitioning would cause collisions.
    repartitioned = partitioned.repartitionById(
        partitioned.rdd.getNumPartitions() or 1, "_range"
    )
    return (
        _with_offsets(
            repartitioned.withColumns(running_totals), partitioned, values, by
        )
        .withColumns({name: col(name) + col(f"_{name}") for name in values})
        .drop("_range", "_place", "_first", *(f"_{name}" for name in values))
    )


def with_ranks(
    df: DataFrame, order: SortOrder, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ranks and group sizes, like ``with_running_totals`` over a constant 1 but shuffling the rows once."""
    if df.rdd.getNumPartitions() <= 1:
        return with_running_totals(df, order, {name: lit(1)}, by)
    partitioned = _partition_by_range(df, [*by, *order])
    ranked = _with_offsets(partitioned, partitioned, {name: lit(1)}, by)
    return ranked.select(
        *df.columns, expr(f"_{name} + _place - _first + 1 AS {name}"), f"{name}_total"
    )


def _partition_by_range(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort rows, adding the partition id ``_range`` and a ``_place`` consecutive within it."""
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Spark samples to choose the range boundaries, so materialize to keep them stable across both reads.
    return materialize(
        partitioned.withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )


def _with_offsets(
    df: DataFrame,
    partitioned: DataFrame,
    values: Mapping[str, Column],
    by: Sequence[str],
) -> DataFrame:
    """Add each group's ``_first`` position in the partition, its sums over preceding partitions, and its totals."""
    group_window = Window.partitionBy(*by)
    sums = (F.sum(value).alias(name) for name, value in values.items())
    offsets = (
        partitioned.groupBy("_range", *by)
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first"), *sums)
        .withColumns(
            {
                f"_{name}": F.sum(name).over(group_window.orderBy("_range")) - col(name)
                for name in values
            }
        )
        .withColumns(
            {f"{name}_total": F.sum(name).over(group_window) for name in values}
        )
    )
    return lookup(df, offsets.drop(*values), ["_range", *by], counts="_rows")


def with_row_number(df: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add consecutive row numbers 1..n to a materialized DataFrame. ``order`` must be a total ordering."""
    return with_ranks(df, order, name).drop(f"{name}_total")


def top_n(df: DataFrame, order: SortOrder, limit: int | None) -> DataFrame:
    """Return the top ``limit`` rows, or all rows if ``None``, sorted and with a 1-based ``rank``."""
    if limit is None:
        return with_row_number(materialize(df), order, "rank").orderBy("rank")
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order)))


def hash_sample(
    df: DataFrame, key_cols: Sequence[str], size: int, seed: int, total: int
) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes, a uniform sample independent of partitioning.

    ``df`` is read twice, so it should already be materialized; ``total`` is its row count. A limit
    alone would send ``size`` rows from every partition to one task, so rows are first filtered by a
    hash threshold, which is raised if too few rows pass.
    """
    if size < 0:
        raise ValueError(f"a sample size must not be negative, got {size}")
    key_hash = xxhash64(lit(seed), *key_cols)
    expected_count = 2 * size + 100
    while expected_count < total:
        candidates = df.filter(key_hash < 2**64 * expected_count // total - 2**63)
        if candidates.count() >= size:
            df = candidates
            break
        expected_count *= 4
    return df.orderBy(key_hash, *key_cols).limit(size)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so no task receives an entire skewed group.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)
