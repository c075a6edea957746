"""A text quality classifier trained on trusted documents and the unlabelled crawl, without negative labels."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, floor, greatest, least, lit, when

from tillhouse.cluster.distribution import lookup
from tillhouse.cluster.scratch import stage
from tillhouse.llm.columns import (
    AliasedTable,
    map_texts,
    repartition_if_small,
    require_positive,
)
from tillhouse.llm.pu_learning import LogisticModel, estimate_prior, minimise_risk
from tillhouse.llm.text_statistics import STATISTICS, compute_text_statistics
from tillhouse.llm.texts import TextBatch
from tillhouse.operators.ordering import hash_sample

SAMPLE_ROWS = 15_000
_FIRST_PRIOR, _PRIOR_ESTIMATES = 0.5, 2
_BINS_PER_LOGIT, _LAST_BIN = 16, 320


class QualityResult(NamedTuple):
    """The scored ``rows``, the ``model`` fitted on ``STATISTICS``, and the estimated fraction of good texts."""

    rows: DataFrame
    model: LogisticModel
    prior: float


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
    keep_text: bool = True,
) -> QualityResult:
    """Add a ``score`` to ``docs`` (``doc_id``, ``text``): the probability of resembling the trusted documents.

    ``trusted`` lists the ``doc_id``s known to be good. The model is trained on at most ``sample_rows``
    trusted documents and at most as many from the whole corpus. Training alternates with estimating the
    class prior from the scores of the whole corpus. The model scores each document on its full text only.

    A null text, or one without words, scores 0. Every row with a trusted id counts as trusted, a null
    id never does, and rows are deduplicated for training. If there are no trusted rows, training is
    skipped and texts score 0.5. The rows and their statistics are staged once; the text column is
    dropped if ``keep_text`` is false.
    """
    require_positive(sample_rows=sample_rows)
    aliased = AliasedTable(docs)
    statistics = map_texts(_compute_feature_arrays, "array<double>", aliased["text"])
    features_df = repartition_if_small(aliased.rows).withColumn(
        "statistics", statistics
    )
    features_df = stage(
        features_df if keep_text else features_df.drop(aliased.alias("text"))
    )
    unlabelled = stage(
        features_df.select(aliased["doc_id"].alias("doc_id"), "statistics").distinct()
    )
    trusted_ids = trusted.select("doc_id").filter("doc_id IS NOT NULL").distinct()
    positives = stage(lookup(unlabelled, trusted_ids, ["doc_id"], "semi"))

    samples = [
        _sample_features(df, sample_rows, seed) for df in (positives, unlabelled)
    ]
    model = LogisticModel(np.zeros(len(STATISTICS)), 0.0)
    prior = _FIRST_PRIOR
    if len(samples[0]):
        for _ in range(_PRIOR_ESTIMATES):
            prior = estimate_prior(
                *_compute_logit_histograms(
                    minimise_risk(*samples, prior), positives, unlabelled
                )
            )
        model = minimise_risk(*samples, prior)
    has_words = col("statistics")[STATISTICS.index("length")] > 0
    score = when(has_words, 1 / (1 + exp(-_logit(model)))).otherwise(0.0)
    return QualityResult(aliased.restore(features_df, {"score": score}), model, prior)


def _compute_feature_arrays(texts: TextBatch) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(texts.size + 1) * len(STATISTICS),
        compute_text_statistics(texts).ravel(),
    )


def _sample_features(df: DataFrame, sample_rows: int, seed: int) -> np.ndarray:
    sample = (
        hash_sample(df, df.columns, sample_rows, seed, df.count())
        .select("statistics")
        .toArrow()
    )
    return (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )


def _compute_logit_histograms(
    model: LogisticModel, positives: DataFrame, unlabelled: DataFrame
) -> np.ndarray:
    """Return one histogram of logits over all positive rows and another over all unlabelled rows."""
    combined = positives.withColumn("side", lit(0)).union(
        unlabelled.withColumn("side", lit(1))
    )
    logit_bin = greatest(
        least(floor(_logit(model) * _BINS_PER_LOGIT), lit(_LAST_BIN)), lit(-_LAST_BIN)
    )
    counts = np.zeros((2, 2 * _LAST_BIN + 1))
    for side, bin_index, count in (
        combined.groupBy("side", logit_bin + _LAST_BIN).count().collect()
    ):
        counts[side, bin_index] = count
    return counts


def _logit(model: LogisticModel) -> Column:
    terms = (
        col("statistics")[index] * weight
        for index, weight in enumerate(model.weights.tolist())
    )
    return sum(terms, lit(model.bias))
