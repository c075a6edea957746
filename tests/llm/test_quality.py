"""Quality scoring tests. Both the clean and the intentionally corrupted texts are synthetic."""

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
from tillhouse.llm.pu_learning import (
    LogisticModel,
    estimate_prior,
    minimise_risk,
    non_negative_risk,
)
from tillhouse.llm.quality import score_quality
from tillhouse.llm.text_statistics import STATISTICS, compute_text_statistics
from tillhouse.llm.texts import TextBatch
from tillhouse.sources.tables import create_local_dataframe


def test_statistics_are_computed_independently_per_text():
    single_stats = compute_text_statistics(
        TextBatch.of(pa.array(["Go go go |\nGo go go |"]))
    )[0]
    ratios = dict(zip(STATISTICS, single_stats**2))
    assert [
        ratios[name]
        for name in (
            "capitals",
            "symbols",
            "commonest_word",
            "doubled_words",
            "repeated_lines",
        )
    ] == (pytest.approx([2 / 25, 2 / 25, 3 / 12, 2 / 12, 1 / 6]))
    batch_stats = compute_text_statistics(
        TextBatch.of(pa.array(["Go", None, "Go go go |\nGo go go |", "|"]))
    )
    assert np.array_equal(batch_stats[2], single_stats) and not batch_stats[1].any()


def test_minimise_risk_separates_classes_without_negative_labels():
    rng = np.random.default_rng(0)
    positives, unlabelled_positives, negatives = (
        rng.normal(mean, 0.1, (600, 2)) for mean in (0, 0, 0.5)
    )
    unlabelled = np.vstack([unlabelled_positives, negatives[:200]])
    model = minimise_risk(positives, unlabelled, 0.75)
    assert (model.logits(unlabelled_positives) > 0).mean() > 0.98 and (
        model.logits(negatives) < 0
    ).mean() > 0.98
    risks = [
        non_negative_risk(candidate, positives, unlabelled, 0.75)
        for candidate in (model, LogisticModel(np.zeros(2), 1))
    ]
    assert 0 <= risks[0] < risks[1] / 5


def test_estimate_prior_returns_ratio_of_positive_only_tails():
    assert estimate_prior(
        np.array([0, 100, 900]), np.array([350, 110, 540])
    ) == pytest.approx(0.6)


@pytest.mark.parametrize(
    "session_name, good_share", [("spark", 0.85), ("wide_spark", 0.4)]
)
def test_score_quality_estimates_prior_and_classifies_unlabelled_texts(
    request, session_name, good_share
):
    session = request.getfixturevalue(session_name)
    rng = random.Random(10)
    corruption_fns = [
        lambda text: text.replace(" ", " | "),
        lambda text: "buy " * len(text),
        lambda text: text.replace(" ", "$$$ "),
    ]
    num_clean = int(2000 * good_share)
    texts = [generate_text(rng, rng.randrange(40, 150), 10**4) for _ in range(2000)]
    rows = list(
        enumerate(
            texts[:num_clean]
            + [rng.choice(corruption_fns)(text) for text in texts[num_clean:]]
        )
    )
    rows += [rows[0], (None, None), (3000, " "), (3001, texts[0] + " buy" * 50_000)]
    trusted_df = create_local_dataframe(
        session,
        [(doc_id,) for doc_id in [*range(0, num_clean, 2), 0, None, -1]],
        "doc_id bigint",
    )

    scored = score_quality(
        create_documents_df(session, rows), trusted_df, sample_rows=1500
    )
    result = scored.rows.collect()
    assert Counter(row[:2] for row in result) == Counter(rows)
    assert scored.prior == pytest.approx(good_share, abs=0.05)
    assert (
        np.mean(
            [
                (row.score >= 0.3) == (row.doc_id < num_clean)
                for row in result
                if (row.doc_id or 0) % 2
            ]
        )
        > 0.97
    )
    scores = {row.doc_id: row.score for row in result}
    assert scores[None] == scores[3000] == 0 and scores[3001] < 0.3


def test_score_quality_handles_empty_trusted_set_and_empty_corpus(spark):
    empty_trusted_df = create_local_dataframe(spark, [], "doc_id bigint")
    result = score_quality(
        with_conflicting_columns(create_documents_df(spark, [(1, "a")])),
        empty_trusted_df,
    ).rows
    assert collect_row_counts(result, "doc_id", "score") == Counter([(1, 0.5)])
    assert_conflicting_columns_preserved(result)
    assert (
        score_quality(create_documents_df(spark, []), empty_trusted_df).rows.collect()
        == []
    )
