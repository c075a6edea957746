from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_row_counts,
    create_documents_df,
    generate_edge_case_corpus,
    with_conflicting_columns,
)
from tillhouse.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)


def collect_transfer_counts(spark, source_sizes, target_sizes, seed=0):
    return np.diff(
        [
            row.bounds
            for row in sorted(
                communication_matrix(spark, source_sizes, target_sizes, seed).collect()
            )
        ]
    )


def test_communication_matrix_has_exact_marginals_for_billions_of_rows(spark):
    source_sizes = [5 * 10**9, 0, 7, 10**6]
    target_sizes = [5 * 10**9 - 13, 20, 10**6]
    matrix = collect_transfer_counts(spark, source_sizes, target_sizes)
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        source_sizes,
        [*target_sizes, 0],
    )


def test_transfer_counts_follow_hypergeometric_distribution(spark):
    observed = Counter(
        np.minimum(collect_transfer_counts(spark, [128] * 64, [128] * 64), 6)
        .ravel()
        .tolist()
    )
    pmf = [comb(128, k) * comb(8064, 128 - k) / comb(8192, 128) for k in range(6)]
    expected = 4096 * np.array([*pmf, 1 - sum(pmf)])
    # The threshold is the 99.9th percentile of the chi-square distribution with six degrees of freedom.
    assert (
        sum((observed[count] - mean) ** 2 / mean for count, mean in enumerate(expected))
        < 22.5
    )


@pytest.mark.parametrize(
    "session_name, shards", [("spark", 3), ("wide_spark", 1), ("spark", 100)]
)
def test_rows_get_unique_contiguous_slots_in_balanced_shards(
    request, session_name, shards
):
    rows = generate_edge_case_corpus()
    result = shuffle_into_shards(
        create_documents_df(request.getfixturevalue(session_name), rows), shards
    )
    assert collect_row_counts(result, "doc_id", "text") == Counter(rows)
    assert collect_row_counts(result, "slot", "shard") == Counter(
        divmod(i, shards) for i in range(len(rows))
    )


def test_shuffle_order_is_random_and_reproducible_by_seed(spark):
    def collect_shuffled_ids(seed):
        shuffled_df = shuffle_into_shards(spark.range(0, 6000, 1, 5), 2, seed).select(
            "shard", "slot", "id"
        )
        return np.array([row.id for row in sorted(shuffled_df.collect())])

    baseline_ids = collect_shuffled_ids(1)
    assert np.array_equal(baseline_ids, collect_shuffled_ids(1))
    for other_ids in (
        np.arange(6000),
        np.roll(baseline_ids, 1),
        collect_shuffled_ids(2),
    ):
        assert abs(np.corrcoef(baseline_ids, other_ids)[0, 1]) < 0.05


def test_written_files_are_in_slot_order(spark, tmp_path):
    write_shards(spark.range(101), str(tmp_path / "out"), 2)
    for shard, size in enumerate([51, 50]):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == [*range(size)]


def test_handles_empty_table_and_conflicting_columns(wide_spark):
    assert shuffle_into_shards(create_documents_df(wide_spark, []), 8).collect() == []
    result = shuffle_into_shards(
        with_conflicting_columns(wide_spark.range(2).selectExpr("'old' AS shard")), 2
    )
    assert collect_row_counts(result, "shard", "slot") == Counter([(0, 0), (1, 0)])
    assert_conflicting_columns_preserved(result)
