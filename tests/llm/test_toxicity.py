"""Toxicity classifier tests on synthetic text, with nonsense words as placeholders for abusive terms."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_row_counts,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.text_cnn import Architecture, TextCnn
from tillhouse.llm.texts import TextBatch
from tillhouse.llm.toxicity import (
    SampleLimits,
    calibrate_thresholds,
    flag_toxic,
    train_classifier,
)
from tillhouse.sources.tables import create_local_dataframe

TOXIC_WORDS = ["grumbleworm", "SNARFLÖ", "blatherpox,"]
SMALL_ARCHITECTURE = Architecture(buckets=2**14)


def generate_labelled_texts(count):
    rng = random.Random(7)
    for doc_id in range(count):
        keyword = rng.choice(TOXIC_WORDS) if doc_id % 5 == 0 else "fine"
        yield doc_id, f"{generate_text(rng, 30)} {keyword} {generate_text(rng, 30)}", int(
            doc_id % 5 == 0
        )


def create_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, label int")


def test_gradients_match_finite_differences():
    model = TextCnn(Architecture(buckets=50, filters_per_width=2))
    rng = np.random.default_rng(0)
    model.embeddings[1:] = rng.normal(size=(50, 8))
    texts = TextBatch.of(pa.array(["a b c d e", "", "f", "b b g h"]))
    labels = np.array([1, 0, 0, 1])
    (row_indices, row_grads), *dense_grads = model.gradients(
        model.hashed(texts), labels
    )
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)

    parameters = [
        model.embeddings,
        model.filters,
        model.filter_bias,
        model.weights,
        model.bias,
    ]
    for parameter, gradient in zip(
        parameters, [embedding_grads, *dense_grads], strict=True
    ):
        perturbation = np.sign(gradient) * 1e-4
        losses = []
        for step in (perturbation, -2 * perturbation, perturbation):
            parameter += step
            losses.append(-np.log(np.abs(1 - labels - model.scores(texts))).mean())
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=0.02
        )


def test_wide_filters_learn_order_dependent_phrase():
    rng = random.Random(8)
    labels = np.arange(1200) % 2
    texts = [
        f"{generate_text(rng, 4, 30)} {'get lost' if toxic else 'lost get'} {generate_text(rng, 4, 30)}"
        for toxic in labels
    ]
    model = TextCnn(SMALL_ARCHITECTURE)
    model.fit(model.hashed(TextBatch.of(pa.array(texts[:1000]))), labels[:1000])
    assert (
        (model.scores(TextBatch.of(pa.array(texts[1000:]))) >= 0.5) == labels[1000:]
    ).mean() > 0.95


def test_classifies_unlabelled_edge_case_and_long_texts_by_content(wide_spark):
    examples = list(generate_labelled_texts(800))
    long_text = generate_text(random.Random(9), 20_000)
    edge_cases = [
        (None, None, 0),
        (900, "", 0),
        (901, long_text, 0),
        (901, f"{long_text} Snarflö", 1),
        examples[0],
        examples[1],
    ]
    rows = [
        (doc_id, text, ["en", "de", None][len(text or "") % 3], toxic)
        for doc_id, text, toxic in examples + edge_cases
    ]
    docs_df = create_local_dataframe(
        wide_spark, rows, "doc_id bigint, text string, lang string, toxic int"
    )
    labels = [(doc_id, toxic) for doc_id, _, toxic in examples[:600]] + [
        (None, 1),
        (601, None),
        (0, 0),
        (5000, 1),
    ]
    actual = flag_toxic(
        docs_df, create_labels_df(wide_spark, labels), shape=SMALL_ARCHITECTURE
    ).collect()
    assert Counter(row[:4] for row in actual) == Counter(rows)
    assert all(row.rejected == row.toxic and 0 <= row.score <= 1 for row in actual)
    assert len({(row.text, row.score) for row in actual}) == len(
        {row.text for row in actual}
    )


def test_training_sample_respects_row_and_byte_limits(spark):
    examples = list(generate_labelled_texts(500))
    docs_df = create_documents_df(spark, [row[:2] for row in examples])
    labels_df = create_labels_df(spark, [row[::2] for row in examples])
    _, ids_df = train_classifier(
        docs_df,
        labels_df,
        SampleLimits(toxic_rows=10, clean_rows=20),
        SMALL_ARCHITECTURE,
    )
    assert Counter(doc_id % 5 == 0 for (doc_id,) in ids_df.collect()) == {
        True: 10,
        False: 20,
    }
    _, ids_df = train_classifier(
        docs_df, labels_df, SampleLimits(text_bytes=5000), SMALL_ARCHITECTURE
    )
    assert (
        4000
        < sum(len(examples[doc_id][1].encode()) for (doc_id,) in ids_df.collect())
        <= 5000
    )


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {"low": (0.05, 0.2), None: (0.8, 0.95), "usual": (0.1, 0.9)}
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
    ] * 20
    scores_df = create_local_dataframe(
        spark, [*rows, ("rare", 0.02, 1)], "lang string, score double, label int"
    )
    thresholds = dict(calibrate_thresholds(scores_df).collect())
    assert all(
        clean < thresholds[lang] <= toxic
        for lang, (clean, toxic) in scores_by_lang.items()
    )
    assert thresholds["usual"] == thresholds["rare"] == 0.5


def test_empty_labels_reject_nothing_and_preserve_other_columns(spark):
    result_df = flag_toxic(
        with_conflicting_columns(create_documents_df(spark, [(1, "a")])),
        create_labels_df(spark, []),
        shape=SMALL_ARCHITECTURE,
    )
    assert collect_row_counts(result_df, "threshold", "rejected") == Counter(
        [(0.5, False)]
    )
    assert_conflicting_columns_preserved(result_df)


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, []).selectExpr("*", "'en' AS lang")
    assert (
        flag_toxic(
            docs_df, create_labels_df(spark, [(1, 1)]), shape=SMALL_ARCHITECTURE
        ).collect()
        == []
    )
