"""Literals built as SQL strings, so an expression of any length takes a single JVM call."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _sql_string_literal(value: str | None) -> str:
    # Hex encoding avoids both escaping and accidental SQL variable substitution.
    return "NULL" if value is None else f"string(X'{value.encode().hex()}')"


def text_array(values: Iterable[str | None]) -> Column:
    """Build an array literal of strings."""
    return expr(
        f"CAST(array({', '.join(map(_sql_string_literal, values))}) AS ARRAY<STRING>)"
    )


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Check whether a string column equals any of the given values."""
    in_list = ", ".join(map(_sql_string_literal, values))
    return expr(f"{column} IN ({in_list})" if in_list else "false")


def number_array(values: Iterable[int]) -> Column:
    """Build an array literal of 64-bit integers."""
    return expr(
        f"CAST(array({', '.join(f'{value}L' for value in values)}) AS ARRAY<BIGINT>)"
    )
