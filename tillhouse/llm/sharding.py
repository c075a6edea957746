"""Uniform random shuffle into exactly sized shards, using only DataFrame operations.

Under a uniform permutation, the row counts sent from each source partition to each destination form
a matrix with a hypergeometric distribution. It is therefore enough to sample that matrix, permute
each partition, route its rows according to the matrix, and permute each destination again (Gustedt,
"Efficient sampling of random permutations", 2008). Each destination is a lane, a contiguous range
of slots in one shard, so no task has to hold a whole shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    rand,
    row_number,
    shiftright,
    xxhash64,
)

from tillhouse.cluster.distribution import lookup, get_shuffle_partitions
from tillhouse.cluster.scratch import stage
from tillhouse.functions.literals import number_array
from tillhouse.llm.columns import AliasedTable, require_positive

# monotonically_increasing_id stores the row number in this many low bits, below the partition ID.
_POSITION_BITS = 33
_LEVELS_PER_STAGE = 4

# Sample the number of successes in urn.draws draws from urn.good successes and urn.bad failures.
# Log-probabilities come from the ratio of consecutive terms, and the Gumbel-max trick gives an exact
# sample. By Hoeffding's bound, counts outside the range have a total probability below 1e-21.
_HYPERGEOMETRIC_SQL = """
    aggregate(
        sequence(
            greatest(0L, urn.draws - urn.bad, floor({mean} - {reach})),
            least(urn.draws, urn.good, ceil({mean} + {reach}))),
        named_struct('weight', 0D, 'best', named_struct('score', double('-inf'), 'good', 0L)),
        (so_far, k) -> named_struct(
            'weight', so_far.weight
                + ln((urn.good - k) / (k + 1D) * (urn.draws - k) / (urn.bad - urn.draws + k + 1D)),
            'best', greatest(
                so_far.best, named_struct('score', so_far.weight - ln(-ln({uniform})), 'good', k))),
        so_far -> so_far.best.good)
"""


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a uniformly random ``shard`` and a contiguous ``slot`` in it, both zero-based.

    Shard row counts differ by at most one, with larger shards first. If there are fewer rows than
    shards, the trailing shards are empty. Assignment ignores content, so nulls, duplicates and long
    texts get no special treatment. The result is deterministic for a given seed, partitioning and
    input order. Each output partition holds consecutive slots of one shard, in order.
    """
    require_positive(shards=shards)
    spark, aliased = df.sparkSession, AliasedTable(df)
    # Materialize the first permutation so that it is stable across downstream task retries.
    permuted_df = aliased.rows.sortWithinPartitions(rand(seed))
    permuted_df = stage(permuted_df.withColumn("ticket", monotonically_increasing_id()))
    permuted_df = permuted_df.withColumn("source", shiftright("ticket", _POSITION_BITS))
    counts_df = stage(permuted_df.groupBy("source").count())
    partition_sizes = dict(counts_df.collect())

    lanes_per_shard, (base_size, remainder) = ceil(
        get_shuffle_partitions(spark) / shards
    ), divmod(sum(partition_sizes.values()), shards)
    lane_sizes = [
        size * (lane + 1) // lanes_per_shard - size * lane // lanes_per_shard
        for size in (base_size + (shard < remainder) for shard in range(shards))
        for lane in range(lanes_per_shard)
    ]
    source_sizes = [
        partition_sizes.get(source, 0)
        for source in range(max(partition_sizes, default=0) + 1)
    ]
    matrix_df = stage(communication_matrix(spark, source_sizes, lane_sizes, seed))

    # Binary search the partition's bounds for each row's lane, unrolled to allow code generation.
    routed_df = lookup(permuted_df, matrix_df, ["source"], counts=counts_df).withColumn(
        "lane", lit(0)
    )
    for level in reversed(range(_tree_depth(lane_sizes))):
        in_upper_half = f"bounds[lane + {2**level}] <= ticket % {2**_POSITION_BITS}"
        routed_df = routed_df.withColumn(
            "lane", expr(f"lane + if({in_upper_half}, {2**level}, 0)")
        )

    lane_window = Window.partitionBy("lane").orderBy(xxhash64(lit(seed), "ticket"))
    shard_sql = f"int(lane div {lanes_per_shard})"
    first_slot = expr(
        f"({base_size}L + int({shard_sql} < {remainder})) * (lane % {lanes_per_shard}) div {lanes_per_shard}"
    )
    return aliased.restore(
        routed_df.drop("bounds").repartitionById(len(lane_sizes), "lane"),
        {
            "shard": expr(shard_sql),
            "slot": first_slot + row_number().over(lane_window) - 1,
        },
    )


def write_shards(df: DataFrame, output_path: str, shards: int, seed: int = 0) -> None:
    """Write shuffled rows to a new Parquet directory partitioned by ``shard``. File names sort in slot order."""
    shuffled_df = shuffle_into_shards(df, shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    shuffled_df.write.partitionBy("shard").parquet(output_path)


def communication_matrix(
    spark: SparkSession,
    source_sizes: Sequence[int],
    lane_sizes: Sequence[int],
    seed: int,
) -> DataFrame:
    """Sample how many rows a uniform permutation sends from each source partition to each lane.

    Each ``source`` sends ``bounds[j + 1] - bounds[j]`` rows to lane ``j``. The sources start as one
    group that is bisected at each level, so the matrix is sampled in parallel and never collected.
    """
    source_levels = _tree_depth(source_sizes)
    lane_levels = _tree_depth(lane_sizes)
    source_offsets = number_array(_padded_prefix_sums(source_sizes))
    matrix_df = (
        spark.range(0, 1, 1, 1)
        .toDF("source")
        .withColumn("bounds", number_array(_padded_prefix_sums(lane_sizes)))
    )
    for level in range(source_levels):
        if level and level % _LEVELS_PER_STAGE == 0:
            matrix_df = matrix_df.repartition(
                min(2**level, get_shuffle_partitions(spark))
            )
        half_size = 2 ** (source_levels - level - 1)
        first_source = col("source") * 2 * half_size
        matrix_df = (
            matrix_df.withColumn(
                "draws",
                source_offsets[first_source + half_size] - source_offsets[first_source],
            )
            .withColumn(
                "taken",
                expr(_sample_lane_bounds_sql(lane_levels, f"{seed}L, {level}, source")),
            )
            .selectExpr(
                "stack(2, 2 * source, taken, 2 * source + 1, zip_with(bounds, taken, (a, b) -> a - b))"
                " AS (source, bounds)"
            )
        )
    return matrix_df.filter(col("source") < len(source_sizes))


def _sample_lane_bounds_sql(levels: int, seed_sql: str) -> str:
    """Build SQL for the lane bounds of ``draws`` rows sampled from ``bounds``, by bisecting the lanes."""
    count_sql = _HYPERGEOMETRIC_SQL.format(
        mean="urn.draws / greatest(urn.good + urn.bad, 1) * urn.good",
        reach="5 * sqrt(least(urn.draws, urn.good))",
        uniform=f"(shiftrightunsigned(xxhash64({seed_sql}, level, i, k), 12) + 0.5D) / {2**52}D",
    )
    step_sql = f"shiftright({2**levels}, level)"
    urn_sql = f"""named_struct(
        'good', bounds[i * {step_sql}] - bounds[(i - 1) * {step_sql}],
        'bad', bounds[(i + 1) * {step_sql}] - bounds[i * {step_sql}],
        'draws', coarse[i div 2 + 1] - coarse[i div 2])"""
    return f"""aggregate(sequence(1, {levels}), array(0L, draws), (coarse, level) ->
        transform(sequence(0, shiftleft(1, level)), i ->
            coarse[i div 2] + if(i % 2 = 0, 0L, transform(array({urn_sql}), urn -> {count_sql})[0])))"""


def _tree_depth(sizes: Sequence[int]) -> int:
    return max(1, (len(sizes) - 1).bit_length())


def _padded_prefix_sums(sizes: Sequence[int]) -> list[int]:
    """Return prefix sums starting at 0, after zero-padding ``sizes`` to a power-of-two length."""
    return list(accumulate([0, *sizes, *[0] * (2 ** _tree_depth(sizes) - len(sizes))]))
