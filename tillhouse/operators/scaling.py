"""Z-score scaling with the population standard deviation. MLlib uses the sample standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Scaler:
    """Per-column means and standard deviations. A constant column has deviation 0 and z-score 0."""

    columns: Sequence[str]
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Compute each column's mean and standard deviation in a single pass."""
        stat_exprs = [
            f"array(avg(double({c})), if(min({c}) = max({c}), 0, stddev_pop({c})))"
            for c in columns
        ]
        stats = np.nan_to_num(np.array(df.selectExpr(*stat_exprs).first(), dtype=float))
        return cls(columns, stats[:, 0], stats[:, 1])

    def standardize(self, df: DataFrame, output_columns: Sequence[str]) -> DataFrame:
        """Add the z-scores of the fitted columns as ``output_columns``."""
        column_stats = zip(
            output_columns, self.columns, self.means.tolist(), self.deviations.tolist()
        )
        return df.withColumns(
            {
                name: (
                    (col(column).cast("double") - mean) / stddev if stddev else lit(0.0)
                )
                for name, column, mean, stddev in column_stats
            }
        )

    def scaled(self, points: np.ndarray) -> np.ndarray:
        """Convert a small array of points, such as cluster centres, to z-scores."""
        return (points - self.means) / np.where(
            self.deviations > 0, self.deviations, np.inf
        )

    def unscaled(self, points: np.ndarray) -> np.ndarray:
        """Convert a small array of standardized points back to the original units."""
        return points * self.deviations + self.means
