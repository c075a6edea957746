import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tillhouse.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from tillhouse.llm.neighbours import IndexSettings, find_nearest_neighbours
from tillhouse.sources.tables import create_local_dataframe


def create_vectors_df(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id bigint, embedding array<double>")


def assert_recall(result, embeddings, query_ids, min_recall):
    """Assert that scores are exact and sorted, and that recall@5 is at least ``min_recall``."""
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    rows, true_positives = sorted(result.collect()), 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    for i, query_id in enumerate(query_ids):
        similarities, neighbours = (unit_vectors * unit_vectors[query_id]).sum(
            axis=1
        ), rows[5 * i : 5 * i + 5]
        similarities[query_id] = -2
        assert [row.score for row in neighbours] == pytest.approx(
            [similarities[row.vec_id] for row in neighbours], abs=1e-12
        )
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        true_positives += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(-similarities, kind="stable")[:5])
        )
    assert true_positives >= min_recall * len(rows)


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.array_equal(hadamard_transform(np.eye(16)) * 4, signs)


def test_probe_order_is_stable_and_covers_all_buckets():
    vectors = np.random.default_rng(0).normal(size=(20, 10))
    tables = CrossPolytopeTables(dimension=10, tables=3, bits=8, seed=0)
    all_buckets = tables.probe(vectors, 256)
    assert np.array_equal(
        np.sort(all_buckets.reshape(20, -1)), np.tile(np.arange(3 * 256), (20, 1))
    )
    assert all(
        np.array_equal(
            tables.probe(vectors, num_probes), all_buckets[:, :, :num_probes]
        )
        for num_probes in (1, 7)
    )


def test_recall_on_random_vectors(spark):
    embeddings = np.random.default_rng(1).normal(size=(3000, 48))
    vectors_df = create_vectors_df(spark, list(enumerate(embeddings.tolist())))
    result = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        index=IndexSettings(bucket_rows=4),
    )
    assert_recall(result, embeddings, range(0, 3000, 20), 0.9)


def test_full_recall_on_large_duplicate_and_near_duplicate_clusters(wide_spark):
    rng = np.random.default_rng(2)
    embeddings = rng.normal(size=(900, 20))
    embeddings[0::3] = embeddings[0]
    embeddings[1::3] = embeddings[1] + rng.normal(size=(300, 20)) / 1000
    vectors_df = create_vectors_df(wide_spark, list(enumerate(embeddings.tolist())))
    query_ids = [vec_id for vec_id in range(0, 900, 4) if vec_id % 3 < 2]
    result = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter(vectors_df.vec_id.isin(query_ids)),
        index=IndexSettings(tables=4, tile_rows=50),
    )
    assert_recall(result, embeddings, query_ids, 1)


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2.0**900, 0]),
        (2, [4]),
        (4, [-1, 0]),
        (5, [0, 1]),
        (5, [3, 4]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    vectors_df = with_conflicting_columns(
        create_vectors_df(
            spark, [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)]
        )
    )
    result = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"),
        index=IndexSettings(recall=0.1),
    )
    assert sorted(result.collect()) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 5, 0.6),
        (0, 4, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    assert (
        find_nearest_neighbours(
            create_vectors_df(spark, rows), create_vectors_df(spark, rows)
        ).collect()
        == []
    )
