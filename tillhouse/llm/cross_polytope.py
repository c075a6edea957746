"""Cross-polytope LSH: hash a randomly rotated unit vector to its nearest signed coordinate axis.

Based on Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular
distance", 2015. Three rounds of random sign flips and Hadamard transforms approximate a random rotation.
"""

from __future__ import annotations

import numpy as np

_ROUNDS = 3
# Lower dimensions have too few distinct pseudo-random rotations.
_MIN_DIMENSION = 16


class CrossPolytopeTables:
    """A set of ``tables`` independent LSH tables with ``2**bits`` buckets each."""

    def __init__(self, dimension: int, tables: int, bits: int, seed: int) -> None:
        padded_dim = max(_MIN_DIMENSION, 1 << (dimension - 1).bit_length())
        num_full_hashes, remaining_bits = divmod(bits, padded_dim.bit_length())
        self.tables, self.buckets = tables, 2**bits
        # A bucket id concatenates several hashes. The last one may use only a subset of the axes.
        self._axes = [padded_dim] * num_full_hashes + [2**remaining_bits // 2] * (
            remaining_bits > 0
        )
        shape = (tables, len(self._axes), _ROUNDS, padded_dim, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def probe(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` buckets most likely to contain neighbours, per vector and table.

        The vector's own bucket comes first. Bucket ids are unique across tables.
        """
        by_table = [
            self._probe_table(unit_vectors, signs, num_probes) for signs in self._signs
        ]
        return (
            np.stack(by_table, axis=1) + self.buckets * np.arange(self.tables)[:, None]
        )

    def _probe_table(
        self, unit_vectors: np.ndarray, signs: np.ndarray, num_probes: int
    ) -> np.ndarray:
        buckets = np.zeros((len(unit_vectors), 1), np.int64)
        scores = np.zeros((len(unit_vectors), 1), np.float32)
        for num_axes, round_signs in zip(self._axes, signs):
            rotated = _rotate(unit_vectors, round_signs)[:, :num_axes]
            vertices, projections = _top_k_per_row(
                np.hstack([rotated, -rotated]), num_probes
            )
            candidates = (
                2 * num_axes * buckets[:, :, None] + vertices[:, None, :]
            ).reshape(len(unit_vectors), -1)
            candidate_scores = (scores[:, :, None] + projections[:, None, :]).reshape(
                len(unit_vectors), -1
            )
            top_indices, scores = _top_k_per_row(candidate_scores, num_probes)
            buckets = np.take_along_axis(candidates, top_indices, axis=1)
        return buckets


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column."""
    size, stride = len(columns), 1
    while stride < size:
        upper, lower = columns.reshape(size // (2 * stride), 2, -1).transpose(1, 0, 2)
        columns = np.stack([upper + lower, upper - lower], axis=1)
        stride = 2 * stride
    return columns.reshape(size, -1) / size**0.5


def _rotate(unit_vectors: np.ndarray, round_signs: np.ndarray) -> np.ndarray:
    columns = np.zeros((round_signs.shape[1], len(unit_vectors)), np.float32)
    columns[: unit_vectors.shape[1]] = unit_vectors.T
    for signs in round_signs:
        columns = hadamard_transform(columns * signs)
    return columns.T


def _top_k_per_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's top ``k``, descending, with ties broken by lowest index."""
    if k == 1:
        indices = values.argmax(axis=1, keepdims=True)
    else:
        indices = np.argsort(-values, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(values, indices, axis=1)
