"""Trends and forecasts of daily revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import forecast, trend
from tillhouse.operators.forecast import FORECAST_DAYS
from tillhouse.plans import mining
from tillhouse.queries.common import cast_decimals_to_double, open_store, read_sales


def _load_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.build_revenue_series(read_sales(spark, data_dir))


def run_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Fit a linear trend to daily revenue, store the series and forecast, and return a fit summary."""
    store = open_store(spark, output_dir)
    return cast_decimals_to_double(
        mining.run_forecast(store, read_sales(spark, data_dir), days)
    )


def fit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line to daily revenue and return unrounded coefficients and goodness of fit."""
    return forecast.describe_fits(
        trend.fit_trend(_load_revenue_series(spark, data_dir))
    )


def forecast_revenue(
    spark: SparkSession, data_dir: str, days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast daily revenue for the next ``days`` days from the linear trend."""
    return cast_decimals_to_double(
        forecast.forecast_revenue(_load_revenue_series(spark, data_dir), days)
    )


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union actual and forecast daily revenue into a single time series."""
    series = _load_revenue_series(spark, data_dir)
    return cast_decimals_to_double(
        forecast.actual_vs_forecast(series, forecast.forecast_revenue(series))
    )


def thinned_forecast_timeline(
    spark: SparkSession, data_dir: str, step: int = 3
) -> DataFrame:
    """Downsample actuals to one in every ``step`` points for charting, then append the forecast."""
    series = _load_revenue_series(spark, data_dir)
    return cast_decimals_to_double(
        forecast.downsample_timeline(series, forecast.forecast_revenue(series), step)
    )


def forecast_by_country(
    spark: SparkSession, data_dir: str, days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast daily revenue per country, fitting a separate trend for each."""
    return forecast.forecast_by_country(read_sales(spark, data_dir), days)


def forecast_with_weekday_effects(
    spark: SparkSession, data_dir: str, days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast daily revenue from the trend and day-of-week seasonality."""
    return forecast.forecast_by_weekday(_load_revenue_series(spark, data_dir), days)


def product_revenue_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a revenue trend per product to identify growing and declining products."""
    return forecast.product_revenue_trends(read_sales(spark, data_dir))


def backtest_revenue_forecast(
    spark: SparkSession, data_dir: str, days: int = FORECAST_DAYS
) -> DataFrame:
    """Backtest the forecast from each month-end cutoff and return error metrics."""
    return forecast.backtest_forecast(_load_revenue_series(spark, data_dir), days)


def unusual_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue outliers relative to the trend, with each day's top customer by spend."""
    return cast_decimals_to_double(forecast.unusual_days(read_sales(spark, data_dir)))
