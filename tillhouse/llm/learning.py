"""Shared classifier utilities: the train/holdout split and the Adam optimiser."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, crc32, lit

from tillhouse.llm.columns import AliasedTable, utf8

FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% evaluation holdout. Null ids are never held out."""
    return coalesce(crc32(utf8(doc_id)) % FOLDS == 0, lit(False))


def select_training_labels(
    labels: DataFrame, label_column: str, id_column: str = "doc_id"
) -> DataFrame:
    """Return the ``doc_id`` and ``label`` of the rows that are not held out."""
    aliased = AliasedTable(labels)
    train_df = aliased.rows.filter(~is_held_out(aliased[id_column]))
    return train_df.select(
        aliased[id_column].alias("doc_id"), aliased[label_column].alias("label")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that cannot overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """In-place Adam optimiser (Kingma and Ba, "Adam: a method for stochastic optimization", 2015)."""

    def __init__(self, *parameters: np.ndarray) -> None:
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, learning_rate: float, *gradients: np.ndarray) -> None:
        """Apply one update to each parameter array, given its gradient."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
