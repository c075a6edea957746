import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    create_input_df,
    collect_tuples,
    run_duckdb_sql,
)
from tillhouse.cluster.scratch import materialize
from tillhouse.operators import kmeans, rfm, segments
from tillhouse.plans import mining
from tillhouse.queries import customers, customers_sql
from tillhouse.queries.common import cast_decimals_to_double
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import create_local_dataframe

METRICS = list(rfm.METRICS)
SEGMENT_NAMES = [
    "Champions",
    "Loyal Customers",
    "At Risk",
    "Lost",
    "Segment 5",
    "Segment 6",
]


def create_metrics_df(spark, points):
    rows = [
        (str(customer_id), recency, frequency, Decimal(monetary))
        for customer_id, (recency, frequency, monetary) in enumerate(points)
    ]
    schema = (
        "customer_id string, recency_days int, frequency bigint, monetary decimal(38,4)"
    )
    return create_local_dataframe(spark, rows, schema)


def query_to_pandas(data_dir, sql):
    columns, rows = run_duckdb_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=columns)


def z_scores(pdf):
    values = pdf[METRICS].to_numpy(float)
    return (values - values.mean(axis=0)) / values.std(axis=0)


def assign_nearest_centres(points, centres):
    return ((points[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)


@pytest.mark.parametrize("size", [2, 6, 7, 8, 9, 203])
def test_scores_match_pandas_quantile_bins(wide_spark, size):
    rng = random.Random(size)
    points = [
        (rng.randrange(1, 90), rng.randrange(1, 4), rng.randrange(1, 99))
        for _ in range(size)
    ]
    scores_pdf = (
        rfm.with_rfm_scores(create_metrics_df(wide_spark, points))
        .orderBy("customer_id")
        .toPandas()
    )

    def assign_quartiles(values):
        return (pd.qcut(values.astype(float), 4, labels=False) + 1).tolist()

    assert (5 - scores_pdf.r_score).tolist() == assign_quartiles(
        scores_pdf.recency_days
    )
    assert scores_pdf.f_score.tolist() == assign_quartiles(
        scores_pdf.frequency.rank(method="first")
    )
    assert scores_pdf.m_score.tolist() == assign_quartiles(scores_pdf.monetary)


@pytest.mark.parametrize("size, frequency_scores", [(1, [1]), (5, [1, 1, 2, 3, 4])])
def test_scoring_and_standardization_with_identical_metrics(
    spark, size, frequency_scores
):
    metrics_df = create_metrics_df(spark, [(3, 7, "0.1")] * size)
    scores_df = (
        rfm.with_rfm_scores(metrics_df)
        .orderBy("customer_id")
        .select("r_score", "f_score", "m_score")
    )
    assert collect_tuples(scores_df) == [(4, score, 1) for score in frequency_scores]
    assert (
        collect_tuples(segments.standardize(metrics_df).select(*segments.FEATURES))
        == [(0, 0, 0)] * size
    )


def test_well_separated_clusters_are_labelled_by_spend(spark):
    centres = [(2, 200, 20000), (30, 100, 8000), (150, 20, 1500), (350, 2, 50)]
    points = [
        [value + offset for value in centre]
        for centre in centres
        for offset in range(3)
    ]
    clustered_df = segments.cluster_customers(create_metrics_df(spark, points))
    expected = [
        (str(customer_id), SEGMENT_NAMES[customer_id // 3]) for customer_id in range(12)
    ]
    assert_same_rows(clustered_df.select("customer_id", "segment_label"), expected)


def test_fewer_distinct_points_than_clusters_give_one_cluster_each(spark):
    clustered_df = segments.cluster_customers(
        create_metrics_df(spark, [(1, 1, 5), (1, 1, 5), (9, 1, 70)])
    )
    assert_same_rows(
        clustered_df.select("segment_label"),
        [(SEGMENT_NAMES[1],), (SEGMENT_NAMES[1],), (SEGMENT_NAMES[0],)],
    )


def test_segments_do_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    frequencies = [int(rng.paretovariate(1)) for _ in range(3000)]
    points = [
        (rng.randrange(700), frequency, rng.randrange(999)) for frequency in frequencies
    ]
    metrics_df = create_metrics_df(spark, points)
    single_partition_df, multi_partition_df = (
        segments.cluster_customers(materialize(metrics_df.repartition(n)))
        for n in (1, 7)
    )
    assert_same_rows(multi_partition_df, collect_tuples(single_partition_df))


def test_stored_segments_match_converged_clustering(spark, sample_dir, store):
    result_df = customers.segment_customers(spark, sample_dir, store.root)
    _, expected_scores = run_duckdb_sql(sample_dir, customers_sql.RFM_SCORES)
    assert_same_rows(result_df.drop("cluster", "segment_label"), expected_scores)
    stored_df = cast_decimals_to_double(
        TableStore(spark, store.root).read(mining.SEGMENTS)
    )
    assert_same_rows(
        stored_df, collect_tuples(result_df.drop("r_score", "f_score", "m_score"))
    )
    result_pdf = result_df.toPandas()
    points = z_scores(result_pdf)
    centres = np.array(
        [points[result_pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        assign_nearest_centres(points, centres) == result_pdf.cluster
    ).mean() >= 1 - segments.CONVERGENCE_TOLERANCE
    avg_spend = result_pdf.groupby("segment_label").monetary.mean()
    assert avg_spend.sort_values(ascending=False).index.tolist() == SEGMENT_NAMES[:4]


def test_segment_profiles_match_converged_clustering_for_each_k(spark, sample_dir):
    customers_pdf = query_to_pandas(sample_dir, customers_sql.RFM_SCORES)
    values = customers_pdf[METRICS].to_numpy(float)
    points = z_scores(customers_pdf)
    profiles_pdf = customers.compare_segment_counts(spark, sample_dir).toPandas()
    assert sorted(set(profiles_pdf.k)) == [3, 4, 5, 6]
    for k, profile in profiles_pdf.sort_values("avg_monetary", ascending=False).groupby(
        "k"
    ):
        assert profile.segment_label.tolist() == SEGMENT_NAMES[:k]
        averages = profile[["avg_recency", "avg_frequency", "avg_monetary"]].to_numpy()
        centres = (averages - values.mean(axis=0)) / values.std(axis=0)
        cluster_sizes = np.bincount(
            assign_nearest_centres(points, centres), minlength=k
        )
        assert profile.customers.sum() == len(points)
        assert np.abs(
            cluster_sizes - profile.customers
        ).sum() <= 2 * segments.CONVERGENCE_TOLERANCE * len(points)
        between_ss = profile.customers @ (centres**2).sum(axis=1)
        assert profile.within_ss.sum() + between_ss == pytest.approx(points.size)


@pytest.mark.parametrize(
    "data, most_inline", [("sample_dir", 256), ("awkward_dir", 256), ("awkward_dir", 0)]
)
def test_refinement_matches_reference_lloyd_algorithm(
    request, spark, monkeypatch, data, most_inline
):
    monkeypatch.setattr(segments, "MOST_INLINE_CENTRES", most_inline)
    data_dir = request.getfixturevalue(data)
    customers_pdf = query_to_pandas(
        data_dir,
        f"""SELECT s.*, l.segment_label FROM ({customers_sql.RFM_SCORES}) s
            LEFT JOIN segment_labels l ON l.customer_id::VARCHAR = s.customer_id""",
    )
    points = z_scores(customers_pdf)
    stored_labels = customers_pdf.segment_label
    centres = np.array(
        [
            points[stored_labels == label].mean(axis=0)
            for label in sorted(set(stored_labels.dropna()))
        ]
    )
    assignments = None
    while not np.array_equal(assignments, assign_nearest_centres(points, centres)):
        assignments = assign_nearest_centres(points, centres)
        for cluster in set(assignments):
            centres[cluster] = points[assignments == cluster].mean(axis=0)
    label_by_cluster = dict(
        zip(
            customers_pdf.monetary.groupby(assignments)
            .mean()
            .sort_values(ascending=False)
            .index,
            SEGMENT_NAMES,
        )
    )
    expected = zip(
        customers_pdf.customer_id, stored_labels, map(label_by_cluster.get, assignments)
    )
    assert_same_rows(customers.refine_segments(spark, data_dir), expected)


def test_segment_is_null_when_no_customers_are_labelled(spark):
    metrics_df = create_metrics_df(spark, [(1, 1, 1)])
    labels_df = create_input_df(spark, "segment_labels", [(99, "Lost")])
    assert collect_tuples(segments.assign_unlabelled(metrics_df, labels_df)) == [
        ("0", None, None)
    ]
    assert collect_tuples(segments.refine_segments(metrics_df, labels_df)) == [
        ("0", None, None)
    ]


def test_distance_tie_is_broken_by_smallest_label(spark):
    metrics_df = create_metrics_df(spark, [(1, 1, 1), (3, 1, 1), (2, 1, 1)])
    labels_df = create_input_df(spark, "segment_labels", [(0, "a"), (1, "Z")])
    assert_same_rows(
        segments.assign_unlabelled(metrics_df, labels_df), [("2", "Z", 1.5**0.5)]
    )


def test_assignment_and_refinement_with_high_cardinality_labels(spark):
    num_labels = 10_001
    metrics_df = create_metrics_df(
        spark,
        [(1, 1, 10 * n + 10) for n in range(num_labels)]
        + [(1, 1, 12), (1, 1, 10 * num_labels + 1)],
    )
    labels_df = create_input_df(
        spark, "segment_labels", [(n, f"L{n}") for n in range(num_labels)]
    )
    assigned_df = segments.assign_unlabelled(metrics_df, labels_df).drop("distance")
    assert_same_rows(
        assigned_df,
        [(str(num_labels), "L0"), (str(num_labels + 1), f"L{num_labels - 1}")],
    )
    names = segments.get_segment_names(num_labels)
    expected = [(str(n), f"L{n}", names[-1 - n]) for n in range(num_labels)]
    expected += [
        (str(num_labels), None, names[-1]),
        (str(num_labels + 1), None, names[0]),
    ]
    assert_same_rows(segments.refine_segments(metrics_df, labels_df), expected)


def test_outlier_gets_own_cluster_and_zero_tolerance_fully_converges(spark):
    rng = random.Random(4)
    points = [
        (rng.randrange(700), rng.randrange(9), rng.randrange(99)) for _ in range(3000)
    ]
    result_pdf = segments.cluster_customers(
        create_metrics_df(spark, [*points, (1, 1, 10**7)]), 3, tolerance=0
    ).toPandas()
    centres = np.array(
        [
            z_scores(result_pdf)[result_pdf.cluster == cluster].mean(axis=0)
            for cluster in range(3)
        ]
    )
    assert (
        assign_nearest_centres(z_scores(result_pdf), centres) == result_pdf.cluster
    ).all()
    assert result_pdf[
        result_pdf.segment_label == SEGMENT_NAMES[0]
    ].customer_id.tolist() == ["3000"]


def test_assign_supports_many_centres(spark):
    points_df = spark.range(200).selectExpr("double(id) AS x")
    assigned_df = kmeans.assign(
        points_df, ["x"], {0: np.arange(0.0, 200.0, 2).reshape(-1, 1)}
    )
    assert_same_rows(
        assigned_df, [(float(x), 0, x // 2, float(x % 2)) for x in range(200)]
    )


@pytest.mark.parametrize("refill, expected", [(False, [4, 1000]), (True, [1, 10])])
def test_empty_cluster_is_reseeded_only_when_refill_is_enabled(spark, refill, expected):
    points_df = create_local_dataframe(spark, [[0.0], [2.0], [10.0]], "x double")
    model = kmeans.fit_centres(
        points_df, ["x"], {0: np.array([[0.0], [1000.0]])}, refill_empty=refill
    )
    assert model[0].ravel().tolist() == expected
