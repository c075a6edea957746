"""Join and repartitioning helpers that keep partitions balanced under data skew."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillhouse.cluster.scratch import stage
from tillhouse.cluster.sizes import estimated_bytes, is_hashable, row_size_bytes

_SELF_BALANCING_WAVES = 64
_MAX_SALTED_KEYS = 1000
# Salts hash to arbitrary partitions, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 16
# At this many fact rows per lookup row, broadcasting costs far less than shuffling the facts.
_FACT_TO_DIMENSION_RATIO = 10
# Cap a broadcast dimension at this multiple of the broadcast threshold and this fraction of the heap.
_DIMENSION_BROADCAST_MULTIPLIER = 32
_DIMENSION_HEAP_FRACTION = 1 / 16


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, raised if needed to use every core."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


def rebalance_scan(scan_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition a scan before expensive work so that large inputs do not cause stragglers.

    Skip the shuffle if the scan has enough partitions per core for scheduling to balance the load.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    task_waves = max(1, scan_df.rdd.getNumPartitions() // num_cores)
    return (
        scan_df
        if task_waves >= _SELF_BALANCING_WAVES
        else scan_df.repartition(task_waves * num_cores, *partition_cols)
    )


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, using a generator to stop Spark from inlining it into every filter."""
    return rows.withColumn(name, expr).withColumn(
        name, F.expr(f"explode(array(`{name}`))")
    )


def null_safe_join(
    rows: DataFrame, members: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality."""
    aliases = {key: f"_member_{key}" for key in on}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(members.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def lookup(
    rows: DataFrame,
    members: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counts: DataFrame | str | None = None,
    task_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to the lookup table ``members`` like ``null_safe_join``, handling skew in ``rows``.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. If the uncompressed size of ``members`` is within
    the session's broadcast threshold, it is broadcast and ``rows`` is not shuffled. Otherwise both
    sides are shuffled, and the most frequent keys are salted in proportion to their row counts. ``counts``
    supplies these, either as a DataFrame of the join keys followed by a count, or as the name of a
    ``members`` column, which is left out of the result. If omitted, counting takes a pass over ``rows``.

    When ``counts`` shows a high fact-to-dimension ratio, the broadcast threshold is up to 32 times as
    high, subject to driver and executor memory.

    ``task_rows`` is the target number of rows per task in a shuffle join, based on those counts.
    If omitted, the join uses the session's partition count.
    """
    if not _estimate_fits_broadcast(members):
        # Size estimates after joins and aggregates are far too high; staging gives an accurate one.
        members = ensure_staged(members)
    if isinstance(counts, str):
        members, counts = members.drop(counts), members.select(*on, counts)
    fits_broadcast = _estimate_fits_broadcast(members) and _fits_broadcast_uncompressed(
        members
    )
    if fits_broadcast or (
        counts is not None and _should_broadcast_dimension(members, counts)
    ):
        return null_safe_join(rows, broadcast(members), on, how)

    counts = (count_rows_per_key(rows, on) if counts is None else counts).toDF(
        *on, "_count"
    )
    num_partitions = get_shuffle_partitions(counts.sparkSession)
    if task_rows is not None:
        ((total_rows,),) = counts.agg(F.sum("_count")).collect()
        num_partitions = max(num_partitions, ceil((total_rows or 0) / task_rows))
    num_salts = _salt_count(counts, on, num_partitions)
    # The input partition ID spreads duplicate rows across salts and is stable across task retries.
    hashable_cols = [field.name for field in rows.schema if is_hashable(field.dataType)]
    salted_df = rows.withColumn(
        "_salt",
        pmod(xxhash64(spark_partition_id(), *hashable_cols), num_salts).cast("int"),
    )
    replicated_df = members.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    if task_rows is not None:
        return _sort_merge_join(
            salted_df, replicated_df, [*on, "_salt"], how, num_partitions
        ).drop("_salt")
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*on, "_salt"], how
    ).drop("_salt")


def even_lookup(
    rows: DataFrame, members: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``lookup`` when ``rows`` has no key skew, such as after an aggregation.

    Spark chooses the join strategy, unless the compressed size would trigger an oversized broadcast.
    """
    is_underestimated = _estimate_fits_broadcast(
        members
    ) and not _fits_broadcast_uncompressed(members)
    return null_safe_join(
        rows, members.hint("merge") if is_underestimated else members, on, how
    )


def ensure_staged(rows: DataFrame) -> DataFrame:
    """Stage the DataFrame as Parquet unless it is already a plain table scan."""
    return rows if _is_plain_scan(rows) else stage(rows)


def count_rows_per_key(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Count rows per join key, in the format ``lookup`` expects for ``counts``."""
    return rows.groupBy(*on).count()


def with_group_values(
    rows: DataFrame, values_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each group's values to its rows. Without ``group_cols``, use the single row of ``values_df``."""
    if group_cols:
        return lookup(rows, values_df, group_cols)
    scalar_subquery = values_df.select(struct("*")).scalar()
    return rows.withColumn("_values", scalar_subquery).select(
        *rows.columns, "_values.*"
    )


def _sort_merge_join(
    rows: DataFrame,
    members: DataFrame,
    on: Sequence[str],
    how: str,
    num_partitions: int,
) -> DataFrame:
    """Join like ``null_safe_join``, using a sort-merge join with ``num_partitions`` partitions.

    A null-safe condition would add a shuffle, so the keys are packed into a struct, where nulls match.
    The two structs must have the same type: even a difference in field nullability would add a shuffle.
    """
    key_type = rows.select(*on).union(members.select(*on)).schema
    left_df, right_df = (
        df.withColumn("_key", struct(*on).cast(key_type))
        .drop(*on)
        .repartition(num_partitions, "_key")
        for df in (rows, members)
    )
    if how in ("semi", "anti"):
        # Use a left join, because Spark would push a semi or anti join below the repartition.
        keys_df = right_df.select("_key").distinct().withColumn("_found", lit(True))
        flagged_df = left_df.join(keys_df.hint("merge"), "_key", "left")
        joined_df = flagged_df.filter(
            isnull("_found") if how == "anti" else "_found"
        ).drop("_found")
    else:
        joined_df = left_df.join(right_df.hint("merge"), "_key", how)
    return joined_df.select("*", "_key.*").select(
        *rows.columns, *joined_df.drop(*left_df.columns).columns
    )


def _salt_count(counts: DataFrame, on: Sequence[str], num_partitions: int) -> Column:
    """Return the number of salts for each row's key. A hash collision only causes unnecessary salting."""
    key_hash_sql = f"xxhash64({', '.join(on)})"
    # The rollup adds the grand total, under a null key.
    hashed_df = counts.selectExpr(f"{key_hash_sql} AS key", "_count")
    totals_df = hashed_df.rollup("key").agg(F.sum("_count").alias("n"))
    top_rows = (
        totals_df.filter("n > 0")
        .orderBy(desc("n"), "key")
        .take(min(num_partitions, _MAX_SALTED_KEYS) + 1)
    )
    top_key_counts = dict(top_rows)
    if not top_key_counts:
        return lit(1)
    rows_per_salt = top_key_counts.pop(None) / (num_partitions * _SALTS_PER_PARTITION)
    keys_sql = ", ".join(f"{key}L" for key in top_key_counts)
    salt_counts_sql = ", ".join(
        f"{key}L, {min(count, ceil(count / rows_per_salt))}"
        for key, count in top_key_counts.items()
    )
    return F.expr(
        f"if({key_hash_sql} IN ({keys_sql}), map({salt_counts_sql})[{key_hash_sql}], 1)"
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the DataFrame is broadcastable by the planner's estimate, which uses file sizes."""
    return _is_local_relation(rows) or estimated_bytes(
        rows
    ) <= _get_broadcast_threshold(rows)


def _fits_broadcast_uncompressed(rows: DataFrame) -> bool:
    """Check whether a DataFrame with a small size estimate is still broadcastable when uncompressed."""
    if _is_local_relation(rows):
        return True
    # Files this small can be read in one task, which avoids a shuffle for the sum.
    input_df = rows.coalesce(1) if _is_plain_scan(rows) else rows
    ((size_bytes,),) = input_df.agg(F.sum(row_size_bytes(rows.schema))).collect()
    return (size_bytes or 0) <= _get_broadcast_threshold(rows)


def _should_broadcast_dimension(members: DataFrame, counts: DataFrame) -> bool:
    """Check that the dimension easily fits every heap and is cheaper to broadcast than shuffling the facts."""
    spark = members.sparkSession
    max_bytes = min(
        _DIMENSION_BROADCAST_MULTIPLIER * _get_broadcast_threshold(members),
        _DIMENSION_HEAP_FRACTION * _min_heap_bytes(spark),
    )
    if estimated_bytes(members) > max_bytes:
        return False
    stats_df = members.agg(F.count("*"), F.sum(row_size_bytes(members.schema)))
    ((dimension_count, size_bytes, fact_count),) = stats_df.select(
        "*", counts.agg(F.sum(counts.columns[-1])).scalar()
    ).collect()
    num_executors = len(spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos())
    return (size_bytes or 0) <= max_bytes and dimension_count * max(
        num_executors, _FACT_TO_DIMENSION_RATIO
    ) <= (fact_count or 0)


def _min_heap_bytes(spark: SparkSession) -> int:
    driver_heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    sc = spark.sparkContext._jsc.sc()
    return (
        driver_heap_bytes
        if sc.isLocal()
        else min(driver_heap_bytes, sc.executorMemory() * 2**20)
    )


def _is_local_relation(rows: DataFrame) -> bool:
    return rows._jdf.queryExecution().optimizedPlan().nodeName() == "LocalRelation"


def _is_plain_scan(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().optimizedPlan()
    return (
        plan.child() if plan.nodeName() == "Project" else plan
    ).nodeName() == "LogicalRelation"
