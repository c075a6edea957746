"""Distance calculations on NumPy arrays of points, for use on executors or the driver."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DISTANCES_PER_BATCH = 2**17


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index and squared distance. Ties go to the lowest index."""
    nearest = np.empty(len(points), np.int64)
    batch_size = max(1, _DISTANCES_PER_BATCH // len(centres))
    for start in range(0, len(points), batch_size):
        deltas = (
            p[:, None] - c
            for p, c in zip(points[start : start + batch_size].T, centres.T)
        )
        nearest[start : start + batch_size] = sum(
            delta * delta for delta in deltas
        ).argmin(axis=1)
    return nearest, ((points - centres[nearest]) ** 2).sum(axis=1)
