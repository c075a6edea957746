"""Date part expressions, all independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    element_at,
    expr,
    format_string,
    get,
    isnotnull,
    month,
    trunc,
    weekday,
    when,
    year,
)

from tillhouse.functions.literals import text_array

# Full English names, in calendar order. The week starts on Monday.
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date) * 10000 + month(date) * 100 + dayofmonth(date)


def date_from_key(key: str) -> Column:
    """Convert a yyyyMMdd key column to a date."""
    return expr(f"make_date({key} div 10000, {key} div 100 % 100, {key} % 100)")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first of the month, a cheaper grouping key than the month label."""
    return trunc(date, "month")


def period_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, or return null if the date is null."""
    return when(isnotnull(date), format_string("%04d-%02d", year(date), month(date)))


def month_name(date: Column | str) -> Column:
    """Return the full English name of the date's month."""
    return element_at(text_array(MONTH_NAMES), month(date))


def day_name(date: Column | str) -> Column:
    """Return the full English name of the date's weekday."""
    return get(text_array(DAY_NAMES), weekday(date))
