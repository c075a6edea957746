import csv
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from math import floor, trunc

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tillhouse.functions import calendar, exact, literals, parsing
from tillhouse.sources.tables import create_local_dataframe

# Each Hypothesis example is a batch of values evaluated in a single Spark job.
few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)
NUMBER_PATTERN = (
    r" {0,2}[+-]?([0-9]{1,45}\.?[0-9]{0,45}|\.[0-9]{1,45})([eE][+-]?[0-9]{1,2})? {0,2}"
)


def evaluate(spark, schema, rows, *columns):
    results = create_local_dataframe(spark, rows, schema).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in results]


def evaluate_on_texts(spark, texts, column):
    return evaluate(spark, "text string", [[text] for text in texts], column)


def round_half_away_from_zero(value, places):
    magnitude = Fraction(floor(abs(value) * 10**places + Fraction(1, 2)), 10**places)
    return magnitude if value >= 0 else -magnitude


@few_examples
@given(
    st.lists(st.from_regex(NUMBER_PATTERN, fullmatch=True), min_size=15, max_size=30)
)
def test_parsed_number_truncates_and_rounds_like_exact_value(spark, texts):
    texts = [
        *texts,
        "1." + "0" * 60 + "1",
        "41." + "9" * 60,
        "0.00004" + "9" * 60,
        "1200e-2",
        "-.5",
        "0e99",
    ]
    for text, parsed in zip(
        texts, evaluate_on_texts(spark, texts, parsing.parse_number("text"))
    ):
        expected = Fraction(Decimal(text))
        parsed = Fraction(parsed)
        if abs(expected) >= 10**31:
            assert abs(parsed) >= 10**31 and (parsed > 0) == (expected > 0)
        else:
            assert trunc(parsed) == trunc(expected)
            assert (parsed.denominator == 1) == (expected.denominator == 1)
            assert round_half_away_from_zero(parsed, 4) == round_half_away_from_zero(
                expected, 4
            )


def test_parse_number_handles_extreme_exponents_without_expansion(spark):
    tiny, huge = evaluate_on_texts(
        spark, ["1e-99999999999999", "-1e" + "9" * 400], parsing.parse_number("text")
    )
    assert tiny == Decimal("0.000001")
    assert huge <= -(10**31)


def test_parse_number_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        ".",
        "e5",
        "1e",
        "1,5",
        "£1",
        "NaN",
        "Infinity",
        "0x10",
        "1d",
        "٣",
    ]
    texts += ["1\n", "\t1", "- 1"]
    assert evaluate_on_texts(spark, texts, parsing.parse_number("text")) == [
        None
    ] * len(texts)


def test_parse_time_accepts_listed_formats_regardless_of_time_zone(wide_spark):
    expected = {
        "3/7/2024 9:05": datetime(2024, 3, 7, 9, 5),
        "03/10/2024 00:30:09": datetime(2024, 3, 10, 0, 30, 9),
        "2024-02-29": datetime(2024, 2, 29),
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
    }
    invalid_texts = [
        "2/29/2023 9:05",
        "13/1/2024 9:05",
        "1/1/2024 24:00",
        "1/1/2024 9:5",
        "1/1/2024 9:05:60",
        "1/1/2024",
        "1/1/24 9:05",
        "2024-1-1",
        "2024-01-01 09:05",
        "2024-01-01T09:05:00Z",
        " 2024-01-01",
        "0000-01-01",
        "today",
    ]
    column = parsing.parse_time("text", [parsing.MONTH_FIRST, parsing.ISO])
    assert evaluate_on_texts(wide_spark, expected, column) == list(expected.values())
    assert evaluate_on_texts(wide_spark, invalid_texts, column) == [None] * len(
        invalid_texts
    )


def test_parse_time_day_first_format(spark):
    column = parsing.parse_time("text", [parsing.DAY_FIRST])
    assert evaluate_on_texts(spark, ["3/7/2024 9:05"], column) == [
        datetime(2024, 7, 3, 9, 5)
    ]


@few_examples
@given(
    st.lists(
        st.lists(st.tuples(st.text('a ,"\\é', max_size=5), st.booleans()), min_size=2),
        min_size=10,
    )
)
def test_split_csv_fields_matches_python_csv_reader(spark, records):
    def format_field(value, always_quote):
        return (
            '"' + value.replace('"', '""') + '"'
            if always_quote or re.search('[,"]', value)
            else value
        )

    lines = [",".join(format_field(*field) for field in record) for record in records]
    assert evaluate_on_texts(spark, lines, parsing.split_csv_fields("text")) == list(
        csv.reader(lines)
    )


def test_split_csv_fields_handles_very_long_quoted_field(spark):
    line = '1,"' + 'a""' * 100_000 + '",2'
    assert evaluate_on_texts(spark, [line], parsing.split_csv_fields("text")) == [
        ["1", 'a"' * 100_000, "2"]
    ]


def test_strip_space_trims_only_leading_and_trailing_unicode_whitespace(spark):
    texts = ["\t 4 2\r\n", " 　42 ", "  ", None]
    assert evaluate_on_texts(spark, texts, parsing.strip_space("text")) == [
        "4 2",
        "42",
        "",
        None,
    ]


def test_literals_preserve_special_characters(spark):
    texts = ["it's", "back\\slash", "${spark.master}", "😀", ""]
    assert evaluate_on_texts(spark, ["x"], literals.text_array([*texts, None])) == [
        [*texts, None]
    ]
    assert evaluate_on_texts(
        spark, [*texts, "x"], literals.is_one_of("text", texts)
    ) == [True] * 5 + [False]


def test_calendar_parts(wide_spark):
    days = [date(2023, 12, 25) + timedelta(days=offset) for offset in range(0, 400, 9)]
    columns = [
        calendar.day_name("day"),
        calendar.month_name("day"),
        calendar.period_label("day"),
    ]
    assert evaluate(
        wide_spark,
        "day date",
        [[day] for day in days],
        *columns,
        calendar.date_key("day"),
    ) == [
        (f"{day:%A}", f"{day:%B}", f"{day:%Y-%m}", int(f"{day:%Y%m%d}")) for day in days
    ]


def test_ratio_comparisons_are_exact_at_threshold(spark):
    rows = [(7, 100), (7 * 10**15 - 1, 10**17), (7 * 10**15 + 1, 10**17)]
    predicates = exact.ratio_at_least("a", "b", 0.07), exact.ratio_above("a", "b", 0.07)
    results = evaluate(spark, "a bigint, b bigint", rows, *predicates)
    assert results == [(True, False), (False, False), (True, True)]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**15)), min_size=10
    )
)
def test_ratios_round_half_away_from_zero(spark, rows):
    rows = [*rows, (201, 200), (-201, 200), (10**12 * 201 - 1, 10**12 * 200)]
    column = exact.rounded_ratio(exact.to_wide_decimal("a"), col("b"), 2)
    assert evaluate(spark, "a bigint, b bigint", rows, column) == [
        round_half_away_from_zero(Fraction(*r), 2) for r in rows
    ]


def test_ratio_sort_key_distinguishes_values_beyond_double_precision(spark):
    base = 10**17
    rows = [(base - 2, base - 1), (base - 1, base), (2 * base - 2, 2 * base), (7, 2)]
    lower, higher, equivalent, largest = evaluate(
        spark, "a bigint, b bigint", rows, exact.ratio_sort_key("a", "b")
    )
    assert lower < higher == equivalent < largest
