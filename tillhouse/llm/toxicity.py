"""Toxicity filtering with a convolutional classifier and a threshold calibrated per language."""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, length, lit, xxhash64

from tillhouse.cluster.distribution import lookup
from tillhouse.cluster.scratch import stage
from tillhouse.llm.columns import AliasedTable, map_texts, repartition_if_small, utf8
from tillhouse.llm.text_cnn import Architecture, TextCnn
from tillhouse.llm.texts import TextBatch
from tillhouse.operators.ordering import hash_sample

DEFAULT_THRESHOLD = 0.5
# Hold out one in this many labelled documents from training, so that every language can be calibrated.
_HOLDOUT_ONE_IN = 8
# Candidate thresholds cover log-odds from -6 to 6.
_STEPS_PER_LOGIT, _LAST_STEP = 4, 24
# Regularization penalty, in misclassifications, per unit of log-odds away from the default threshold.
_PENALTY_PER_LOGIT = 1.0


class SampleLimits(NamedTuple):
    """Upper limits on the training sample's row counts and total text size in bytes."""

    toxic_rows: int = 3000
    clean_rows: int = 7000
    text_bytes: int = 40 * 2**20
    #: Longer texts are excluded from training but still scored.
    bytes_of_one_text: int = 2**18


def flag_toxic(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    shape: Architecture = Architecture(),
    keep_text: bool = True,
) -> DataFrame:
    """Add ``score``, ``threshold`` and ``rejected`` columns to ``docs`` (``doc_id``, ``text``, ``lang``).

    ``labels`` has a ``doc_id`` and a ``label``, 1 for toxic and 0 for clean. The model is trained on a
    sample within ``limits``, and thresholds are calibrated on all remaining labelled documents. A score
    depends only on the row's full text; the row is rejected if its score is at least the threshold.

    Null ids and labels are ignored in training. An id with both labels counts as toxic, and for duplicate
    ids the lexicographically smallest text is used for training. Null and empty texts get the same low
    score, as does every text if there are no labels. A null language forms its own group, and a language
    without labels gets the default threshold. Scored rows are staged once, with text only if ``keep_text``.
    """
    aliased = AliasedTable(docs)
    doc_id = aliased["doc_id"]
    text = aliased["text"]
    lang = aliased["lang"]
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("label").cast("int").isin(0, 1)
    )
    deduplicated_labels = stage(
        valid_labels.groupBy("doc_id").agg(
            F.max(col("label").cast("int")).alias("label")
        )
    )
    model, train_ids = train_classifier(
        aliased.revealing("doc_id", "text"), deduplicated_labels, limits, shape
    )

    partitioned = repartition_if_small(aliased.rows)
    scored = partitioned.withColumns(
        {"lang": lang.cast("string"), "score": score(model, text)}
    )
    scored = stage(scored if keep_text else scored.drop(aliased.alias("text")))
    holdout_labels = deduplicated_labels.join(train_ids, "doc_id", "anti")
    thresholds = calibrate_thresholds(
        lookup(
            scored.select(doc_id.alias("doc_id"), "lang", "score"),
            holdout_labels,
            ["doc_id"],
        )
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    outputs = {
        "score": "score",
        "threshold": threshold,
        "rejected": col("score") >= threshold,
    }
    return aliased.restore(lookup(scored, stage(thresholds), ["lang"], "left"), outputs)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    shape: Architecture = Architecture(),
) -> tuple[TextCnn, DataFrame]:
    """Train on a sample of labelled texts and return the model and sampled ids. Expects one label per id."""
    label_counts = dict(labels.groupBy("label").count().collect())
    train_candidates = labels.filter(
        xxhash64(lit("reserve"), "doc_id") % _HOLDOUT_ONE_IN != 0
    )
    clean, toxic = (
        hash_sample(
            train_candidates.filter(col("label") == label),
            ["doc_id"],
            max_rows,
            shape.seed,
            label_counts.get(label, 0),
        )
        for label, max_rows in enumerate([limits.clean_rows, limits.toxic_rows])
    )
    examples = docs.join(broadcast(clean.union(toxic)), "doc_id").groupBy(
        "doc_id", "label"
    )
    text_bytes = coalesce(length("text"), lit(0))
    cumulative_bytes = F.sum(text_bytes).over(
        Window.orderBy(xxhash64(lit("order"), "doc_id"), "doc_id")
    )
    sample = (
        examples.agg(F.min(utf8(col("text"))).alias("text"))
        .filter(text_bytes <= limits.bytes_of_one_text)
        .withColumn("filled", cumulative_bytes)
        .filter(col("filled") <= limits.text_bytes)
    )

    # Train in the task that applies the byte limit, so the driver collects the parameters, not the texts.
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        train_table = pa.Table.from_batches(batches)
        model = TextCnn(shape)
        is_toxic = train_table["label"].to_numpy()
        model.fit(model.hashed(TextBatch.of(train_table["text"])), is_toxic)
        if 0 < is_toxic.sum() < len(is_toxic):
            # Correct the log-odds for the difference in class priors between the sample and the corpus.
            model.bias += log(label_counts[1] / label_counts[0]) - log(
                is_toxic.sum() / (1 - is_toxic).sum()
            )
        train_ids = pa.ListArray.from_arrays(
            [0, len(train_table)], train_table["doc_id"].combine_chunks()
        )
        yield pa.record_batch({"parameters": [model.to_bytes()], "ids": train_ids})

    fit_result = sample.mapInArrow(
        fit_partition, f"parameters binary, ids array<{dict(sample.dtypes)['doc_id']}>"
    ).toArrow()
    model = (
        TextCnn.from_bytes(fit_result["parameters"][0].as_py(), shape)
        if fit_result
        else TextCnn(shape)
    )
    train_ids = pa.table({"doc_id": fit_result["ids"].combine_chunks().flatten()})
    return model, docs.sparkSession.createDataFrame(train_ids)


def score(model: TextCnn, text: Column) -> Column:
    """Return the predicted probability that each text is toxic."""
    return map_texts(lambda texts: pa.array(model.scores(texts)), "double", text)


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Find the ``threshold`` per ``lang`` that minimizes misclassifications, given ``score`` and ``label``.

    A small penalty regularizes languages with few labels towards the default threshold.
    """
    logit = "ln(greatest(score, 1e-9)) - ln(greatest(1 - score, 1e-9))"
    histogram = scored.groupBy(
        "lang", "label", expr(f"floor(({logit}) * {_STEPS_PER_LOGIT}) AS bin")
    ).count()
    candidates = histogram.withColumn(
        "step", expr(f"explode(sequence({-_LAST_STEP}, {_LAST_STEP}))")
    )
    error_counts = candidates.groupBy("lang", "step").agg(
        expr("sum(if(int(bin >= step) = label, 0, count)) AS mistakes")
    )
    cost = f"mistakes + {_PENALTY_PER_LOGIT} * abs(step) / {_STEPS_PER_LOGIT}"
    best_logit = f"min_by(step, struct({cost}, abs(step), -step)) / {_STEPS_PER_LOGIT}"
    return error_counts.groupBy("lang").agg(
        expr(f"1 / (1 + exp(-({best_logit}))) AS threshold")
    )
