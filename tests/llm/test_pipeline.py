"""Corpus pipeline tests. All texts are synthetic, with a nonsense word as a placeholder for toxic content."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_row_counts,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.sources.tables import create_local_dataframe

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_data_folder(spark, data_dir, **rows_by_table):
    for name, schema in TABLE_SCHEMAS.items():
        create_local_dataframe(
            spark, rows_by_table.get(name, []), schema
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_cleans_injected_cases_and_preserves_clean_documents(
    spark, tmp_path, library_ids
):
    rng = random.Random(11)
    clean_docs = {doc_id: generate_text(rng, 80, 10**4) for doc_id in range(200)}
    toxic_docs = {
        doc_id: f"{generate_text(rng, 80, 10**4)} grumbleworm"
        for doc_id in range(200, 260)
    }
    passage = generate_text(rng, 60, 10**4)
    question = generate_text(rng, 12, 10**4)
    unique_texts = [generate_text(rng, 80, 10**4) for _ in range(2)]
    injected_docs = {
        300: clean_docs[0],
        301: clean_docs[1].replace("w", "W"),
        302: f"{unique_texts[0]}<{passage}>",
        303: f"[{passage}]{unique_texts[1]}",
        304: f"Ask: {question}?",
        305: question,
        306: None,
        None: "without an id",
    }
    rows = [
        (doc_id, text, "en", None, text and len(text))
        for doc_id, text in (clean_docs | toxic_docs | injected_docs).items()
    ]
    labels = [(doc_id, 1, int(doc_id in toxic_docs)) for doc_id in range(20, 250)]
    data_dir = write_data_folder(
        spark,
        tmp_path,
        documents=rows + rows[5:7],
        labels=labels,
        benchmark=[(1, question)],
    )

    expected = clean_docs | {
        302: f"{unique_texts[0]}<>",
        303: f"[]{unique_texts[1]}",
        304: "Ask: ?",
        306: "",
        None: "without an id",
    }
    result = corpus_pipeline.run(spark, data_dir).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        expected.items()
    )
    assert all(
        row.token_ids == library_ids(row.text) and row.n_tokens == len(row.token_ids)
        for row in result
    )
    assert all((row.n_chars or 0) == len(row.text) for row in result)


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_stage_preserves_conflicting_input_columns(spark, tmp_path, name, apply):
    conflicting_exprs = [
        f"'own' AS {column}"
        for column in ("score", "rejected", "removed", "n_words", "ids", "decoded")
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, "some words")]).selectExpr(
            "*", *conflicting_exprs
        )
    )
    result = apply(spark, docs, write_data_folder(spark, tmp_path))
    assert result.columns == docs.columns or name == corpus_pipeline.STAGES[-1][0]
    assert collect_row_counts(result, *docs.columns[:8]) == Counter(
        [(1, "some words", *["own"] * 6)]
    )
    assert_conflicting_columns_preserved(result)


def test_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path))
    assert result.collect() == [] and "token_ids" in result.columns
