"""Tests for the built-in corpus reports, run against the sample tables."""

import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    collect_row_counts,
    sha256_hex,
    reference_simhash_groups,
    reference_byte_dedup,
)
from tests.llm.test_neighbours import assert_recall
from tests.support import recorded_plans
from tillhouse.llm import queries, queries_sql


def table(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def texts(sample_dir):
    return table(sample_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "report, sql",
    [
        pytest.param(
            queries.repeated_word_windows,
            queries_sql.REPEATED_WORD_WINDOWS,
            id="windows",
        ),
        pytest.param(queries.url_verdicts, queries_sql.URL_VERDICTS, id="urls"),
        pytest.param(
            queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP, id="benchmark"
        ),
    ],
)
def test_report_matches_reference_sql(spark, sample_dir, report, sql):
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
        )
    expected = connection.sql(sql)
    result = report(spark, sample_dir)
    assert result.columns == expected.columns
    assert collect_row_counts(result) == Counter(expected.fetchall())


def test_token_digests(spark, sample_dir, texts, library_ids):
    token_arrays = [np.array(library_ids(text), "<u4") for _, text in texts]
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256_hex(token_ids.tobytes()),
            sha256_hex(text.encode()),
        )
        for (doc_id, text), token_ids in zip(texts, token_arrays)
    ]
    assert collect_row_counts(queries.token_round_trip(spark, sample_dir)) == Counter(
        expected
    )


def test_repeated_byte_digests(spark, sample_dir, texts):
    expected = [
        (*counts, sha256_hex(remaining_bytes))
        for *counts, remaining_bytes in reference_byte_dedup(texts, 200)
    ]
    assert collect_row_counts(
        queries.repeated_byte_spans(spark, sample_dir)
    ) == Counter(expected)


def test_near_duplicate_groups(spark, sample_dir, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in reference_simhash_groups(texts)
    ]
    assert collect_row_counts(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == Counter(expected)


def test_nearest_vectors_recall(spark, sample_dir):
    embeddings = np.array(
        [
            vector
            for _, vector in sorted(
                table(sample_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert_recall(
        queries.nearest_vectors(spark, sample_dir),
        embeddings,
        range(0, len(embeddings), 50),
        0.9,
    )


def test_shards_contain_each_document_exactly_once(spark, sample_dir, texts):
    result = queries.shuffled_shards(spark, sample_dir)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts
    ]
    assert collect_row_counts(result.drop("shard", "slot")) == Counter(expected)
    assert collect_row_counts(result, "slot", "shard") == Counter(
        divmod(i, 8) for i in range(len(texts))
    )


@pytest.mark.parametrize("report", [queries.shuffled_shards, queries.url_verdicts])
def test_sharding_and_url_plans_have_no_python_operators_or_cross_joins(
    spark, sample_dir, report
):
    with recorded_plans(spark) as plans:
        report(spark, sample_dir).collect()
    assert len(plans) > 3 and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize(
    "report, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy_in_both_classes(spark, data_root, report, label):
    data_dir = str(data_root / "sf0.1")
    true_labels = dict(table(data_dir, "labels", "doc_id", label))
    result = report(spark, data_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in result)
    for target_class in (0, 1):
        assert (
            np.mean(
                [
                    r.predicted == target_class
                    for r in result
                    if r.held_out and true_labels.get(r.doc_id) == target_class
                ]
            )
            > 0.85
        )


@pytest.mark.parametrize("report", [queries.toxicity_scores, queries.quality_scores])
def test_scores_are_independent_of_held_out_labels_and_language(
    spark, sample_dir, tmp_path, report
):
    labels = [
        {
            "doc_id": doc_id,
            "quality": quality ^ is_held_out(doc_id),
            "toxic": toxic ^ is_held_out(doc_id),
        }
        for doc_id, quality, toxic in table(
            sample_dir, "labels", "doc_id", "quality", "toxic"
        )
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    docs = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])[
        ::-1
    ]
    pq.write_table(
        docs.append_column("lang", pa.repeat("xx", len(docs))),
        tmp_path / "documents.parquet",
    )
    scores = [
        collect_row_counts(report(spark, data_dir), "doc_id", "score")
        for data_dir in (sample_dir, str(tmp_path))
    ]
    assert scores[0] == scores[1]
