"""Parse CSV fields, numbers and timestamps from strings. Invalid input yields null, never an error.

Each function takes the name of a string column or a SQL expression that evaluates to a string.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, regexp_replace, when

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_SHORT_NUMBER_PATTERN = r"\A-?\d{1,30}(?:\.\d{1,5})?\z"
_TIME_OF_DAY_PATTERN = r"(\d\d?:\d\d(?::\d\d)?)"

# Truncates a number to five decimal places and at most 37 leading digits, then appends a sticky digit.
_TRUNCATE_NUMBER_SQL = r"""
    transform(
        array(named_struct(
            'sign', regexp_extract({text}, r'\A *(-?)'),
            'digits', regexp_replace({text}, r'\A[ +-]*+[0.]*+|[. ]|[eE].*', ''),
            'shift', coalesce(try_cast(regexp_extract({text}, r'[eE](.*)') AS DOUBLE), 0)
                     - length(regexp_extract({text}, r'\.(\d*)')) + 5)),
        n -> n.sign
             || rpad(n.digits, int(least(greatest(length(n.digits) + n.shift, 0), 37)), '0')
             || if(n.digits != '' AND length(rtrim('0', n.digits)) > length(n.digits) + n.shift, 1, 0)
             || 'e-6'
    )[0]"""


class TimeLayout(NamedTuple):
    """A timestamp format: a regex and the replacement that puts its groups in ISO order."""

    pattern: str
    iso_order: str


MONTH_FIRST = TimeLayout(
    rf"\A(\d\d?)/(\d\d?)/(?!0000)(\d{{4}}) {_TIME_OF_DAY_PATTERN}\z", "$3-$1-$2 $4"
)
DAY_FIRST = TimeLayout(MONTH_FIRST.pattern, "$3-$2-$1 $4")
ISO = TimeLayout(r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z", "$0")


def strip_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def split_csv_fields(line: str) -> Column:
    """Split a CSV line with any number of fields into an array of unquoted values."""
    unquote_sql = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    quoted_split_sql = f"transform(regexp_extract_all({line} || ',', r'{_CSV_FIELD_PATTERN}'), field -> {unquote_sql})"
    return expr(
        f"""if(contains({line}, '"'), {quoted_split_sql}, split({line}, ','))"""
    )


def parse_number(text: str) -> Column:
    """Parse a number with optional sign, fraction, exponent and spaces as ``decimal(38,6)``.

    The first five decimal places are preserved. The sixth is a sticky digit, set to 1 if any non-zero
    digit follows them, so integer checks, truncation and rounding to four places match the original
    number exactly. Values that overflow the type keep their sign and have a magnitude of at least 10^31.
    """
    normalized_sql = f"""
        CASE WHEN {text} RLIKE r'{_SHORT_NUMBER_PATTERN}' THEN {text}
             WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN {_TRUNCATE_NUMBER_SQL.format(text=text)} END"""
    return expr(f"try_cast({normalized_sql} AS DECIMAL(38,6))")


def parse_time(text: str, layouts: Sequence[TimeLayout]) -> Column:
    """Parse a ``timestamp_ntz`` with the first matching layout; null if unmatched or invalid."""
    iso_candidates = [
        when(
            expr(text).rlike(pattern), regexp_replace(expr(text), pattern, replacement)
        )
        for pattern, replacement in layouts
    ]
    return coalesce(*iso_candidates).try_cast("timestamp_ntz")
