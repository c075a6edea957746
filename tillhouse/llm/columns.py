"""Helpers for passing input columns through an operator and deriving new columns from text."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillhouse.cluster.sizes import estimated_bytes
from tillhouse.llm.texts import BATCH_BYTES, TextBatch, get_chunk_offsets

_SMALL_BYTES_PER_CORE = 16 * 2**20


class AliasedTable:
    """Gives a DataFrame's columns internal aliases to avoid name collisions with an operator's columns."""

    def __init__(self, df: DataFrame) -> None:
        self._names = {
            f"_carried{index}": name for index, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._names)

    def alias(self, name: str) -> str:
        """Return the alias of the first column called ``name``, preferring a case-sensitive match."""
        for matches in (str.__eq__, lambda left, right: left.lower() == right.lower()):
            for alias, original in self._names.items():
                if matches(original, name):
                    return alias
        raise ValueError(f"no column {name!r} among {list(self._names.values())}")

    def __getitem__(self, name: str) -> Column:
        return col(self.alias(name))

    def __contains__(self, name: str) -> bool:
        return name.lower() in map(str.lower, self._names.values())

    def revealing(self, *names: str) -> DataFrame:
        """Restore the original names of the given columns, leaving the rest aliased."""
        return self.rows.withColumnsRenamed({self.alias(name): name for name in names})

    def as_given(self, df: DataFrame) -> DataFrame:
        """Project a DataFrame derived from ``revealing`` back to the original column names and order."""
        available = set(df.columns)
        selected = [
            alias if alias in available else name for alias, name in self._names.items()
        ]
        return df.select(*selected).toDF(*self._names.values())

    def restore(self, df: DataFrame, outputs: Mapping[str, Column | str]) -> DataFrame:
        """Select the passthrough columns still in ``df`` under their original names, plus ``outputs``."""
        output_names = {name.lower() for name in outputs}
        available = set(df.columns)
        passthrough = [
            alias
            for alias, name in self._names.items()
            if alias in available and name.lower() not in output_names
        ]
        return df.select(*passthrough, *outputs.values()).toDF(
            *map(self._names.get, passthrough), *outputs
        )


def utf8(text: Column) -> Column:
    """Cast a text column to its UTF-8 bytes."""
    return text.cast("string").cast("binary")


def map_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *extra_columns: Column,
) -> Column:
    """Compute one value per text. ``func`` takes a small ``TextBatch`` and ``extra_columns`` as Arrow arrays."""

    @arrow_udf(result_type)
    def apply_in_batches(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        slices = [
            slice(*bounds)
            for bounds in pairwise(
                get_chunk_offsets(TextBatch.of(texts).bounds, BATCH_BYTES)
            )
        ]
        results = [
            func(TextBatch.of(texts[rows]), *(array[rows] for array in extra_arrays))
            for rows in slices
        ]
        return pa.concat_arrays(results)

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it in each filter on its result.
    return apply_in_batches.asNondeterministic()(utf8(text), *extra_columns)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is a few small files; otherwise return it unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) <= num_cores * _SMALL_BYTES_PER_CORE
    return (
        df.repartition(num_cores)
        if is_small and 0 < len(df.inputFiles()) < num_cores
        else df
    )


def require_positive(**parameters: float) -> None:
    """Raise ``ValueError`` for the first parameter that is not positive."""
    for name, value in parameters.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, got {value}")
