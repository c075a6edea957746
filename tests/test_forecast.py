from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_same_rows,
    make_invoice_line,
    collect_tuples,
    create_line_sales,
)
from tillhouse.operators import forecast, trend
from tillhouse.plans import mining
from tillhouse.sources.tables import create_local_dataframe

MONDAY = date(2024, 1, 1)


def create_revenue_series(spark, revenues, days=None):
    days = days or range(len(revenues))
    rows = [
        (MONDAY + timedelta(day), Decimal(revenue))
        for day, revenue in zip(days, revenues)
    ]
    return trend.index_series(
        create_local_dataframe(
            spark, rows, "full_date date, daily_revenue decimal(38,4)"
        )
    )


def forecast_values(series_df, days):
    return [
        str(value)
        for _, value in sorted(
            collect_tuples(forecast.forecast_revenue(series_df, days))
        )
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.decimals("0.0001", "1e6", places=4), min_size=2, max_size=40, unique=True
    )
)
def test_trend_matches_numpy_polyfit(spark, revenues):
    fit_df = trend.fit_trend(create_revenue_series(spark, revenues))
    actual = fit_df.select(
        trend.compute_slope().value(), trend.predict_at("0").value(), "r2_score"
    ).first()
    x = np.arange(len(revenues))
    y = np.array(revenues, dtype=float)
    assert tuple(actual) == pytest.approx(
        (*np.polyfit(x, y, 1), np.corrcoef(x, y)[0, 1] ** 2), abs=1e-6
    )


def test_forecast_ignores_history_gaps_and_advances_by_calendar_day(spark):
    result_df = forecast.forecast_revenue(
        create_revenue_series(spark, [10, 20, 30], days=[0, 1, 30]), 2
    )
    assert collect_tuples(result_df) == [(date(2024, 2, 1), 40), (date(2024, 2, 2), 50)]


def test_forecast_rounds_half_away_from_zero_and_allows_negatives(spark):
    assert forecast_values(create_revenue_series(spark, ["5.025", "3.015"]), 3) == [
        "1.01",
        "-1.01",
        "-3.02",
    ]


@pytest.mark.parametrize(
    "revenues, r2_score", [(["2.675"], None), (["2.675"] * 3, 1.0)]
)
def test_constant_revenue_produces_flat_forecast(spark, revenues, r2_score):
    summary = forecast.summarize_forecast(
        create_revenue_series(spark, revenues)
    ).first()
    assert (summary.r2_score, summary.slope_per_day, summary.intercept) == (
        r2_score,
        0,
        Decimal("2.68"),
    )
    assert forecast_values(create_revenue_series(spark, revenues), 2) == [
        "2.68",
        "2.68",
    ]


def test_max_sale_amount_does_not_overflow(spark):
    lines = [make_invoice_line(day=MONDAY + timedelta(day)) for day in range(3000)]
    sales = create_line_sales(
        spark,
        [
            *lines,
            make_invoice_line(
                quantity=2**31 - 1, price="99999999999999.9999", customer=2
            ),
        ],
    )
    assert forecast.summarize_forecast(
        forecast.build_revenue_series(sales)
    ).first().slope_per_day < -(10**17)
    assert collect_tuples(
        forecast.unusual_days(sales).select("full_date", "top_customer_id")
    ) == [(MONDAY, "2")]


def test_perfect_linear_trend_has_no_outliers(spark):
    lines = [
        make_invoice_line(price=Decimal("0.1") * (day + 1), day=MONDAY + timedelta(day))
        for day in range(50)
    ]
    assert forecast.unusual_days(create_line_sales(spark, lines)).isEmpty()


def test_zero_day_horizon_is_rejected_before_any_write(spark, store):
    with pytest.raises(ValueError, match="at least 1 day"):
        mining.run_forecast(store, create_line_sales(spark, [make_invoice_line()]), 0)
    assert store.names() == []


def test_weekday_model_matches_least_squares_with_one_hot_weekdays(spark):
    days = [day for day in range(60) if day % 7 != 5 and day % 11]
    revenues = np.random.default_rng(0).integers(1, 1000, len(days)).tolist()

    def build_design_matrix(day_offsets):
        return np.column_stack([day_offsets, np.eye(7)[np.array(day_offsets) % 7]])

    future_days = range(days[-1] + 1, days[-1] + 31)
    predicted = (
        build_design_matrix(future_days)
        @ np.linalg.lstsq(build_design_matrix(days), revenues)[0]
    )
    assert_same_rows(
        forecast.forecast_by_weekday(create_revenue_series(spark, revenues, days)).drop(
            "day_name"
        ),
        [
            (MONDAY + timedelta(day), None if day % 7 == 5 else value)
            for day, value in zip(future_days, predicted)
        ],
    )


def test_weekday_model_has_no_slope_until_a_weekday_repeats(spark):
    result_df = (
        forecast.forecast_by_weekday(create_revenue_series(spark, [10, 30]), 7)
        .dropna()
        .drop("full_date")
    )
    assert collect_tuples(result_df) == [("Monday", 10), ("Tuesday", 30)]
