"""Revenue forecasts, timelines and diagnostics.

``daily`` is a DataFrame of ``full_date`` and ``daily_revenue``; ``series`` also has ``day_index``.
Both have at most one row per date, which bounds the size of windows over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    lead,
    lit,
    row_number,
    sequence,
    sqrt,
    stddev_pop,
    try_divide,
    try_element_at,
    weekday,
)

from tillhouse.cluster.scratch import materialize
from tillhouse.functions.calendar import day_name, month_start
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.reports import compute_daily_revenue, sum_revenue
from tillhouse.operators.sales import Sales
from tillhouse.operators.trend import (
    fit_trend,
    index_series,
    predict_ahead,
    predict_at,
    compute_slope,
    build_trend_aggregates,
)

FORECAST_DAYS = 30
# A residual standard deviation below this is treated as rounding noise around a perfect fit.
_MIN_DEVIATION = 1e-6


def build_revenue_series(sales: Sales) -> DataFrame:
    """Return total daily revenue as an indexed time series."""
    return index_series(compute_daily_revenue(sales.lines)).select(
        "full_date", "day_index", "daily_revenue"
    )


def validate_horizon(days: int) -> None:
    """Raise ``ValueError`` if the forecast horizon is less than one day."""
    if days < 1:
        raise ValueError(f"a forecast covers at least 1 day, got {days}")


def _with_horizon(fits: DataFrame, days: int) -> DataFrame:
    """Explode each fit into one row per ``horizon`` 1..days, dated that many calendar days after ``last_date``."""
    validate_horizon(days)
    exploded = fits.withColumn("horizon", explode(sequence(lit(1), lit(days))))
    return exploded.withColumn("full_date", date_add("last_date", "horizon"))


def forecast_revenue(series: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Extrapolate the trend for ``days`` days, rounded to two decimal places. Values may be negative."""
    forecast = predict_ahead("horizon").rounded().alias("forecasted_revenue")
    return _with_horizon(fit_trend(series), days).select("full_date", forecast)


def summarize_forecast(series: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Return a one-row summary of the fit and its forecast, or no rows for an empty series."""
    validate_horizon(days)
    return fit_trend(series).select(
        lit("LinearRegression").alias("model"),
        # The inner round removes floating-point noise, which could round a halfway value either way.
        F.round(F.round("r2_score", 12), 4).alias("r2_score"),
        compute_slope().rounded().alias("slope_per_day"),
        predict_at("0").rounded().alias("intercept"),
        date_add("last_date", 1).alias("forecast_start"),
        date_add("last_date", days).alias("forecast_end"),
        # The mean of a linear forecast equals its value at the midpoint.
        predict_ahead(f"{days + 1} / 2")
        .rounded()
        .alias("avg_forecasted_daily_revenue"),
    )


def actual_vs_forecast(daily: DataFrame, forecast: DataFrame) -> DataFrame:
    """Union actual and forecast revenue into one timeline, labelled by ``kind``."""
    return daily.selectExpr(
        "full_date", "daily_revenue AS revenue", "'actual' AS kind"
    ).union(
        forecast.selectExpr(
            "full_date", "CAST(forecasted_revenue AS DECIMAL(38,4))", "'forecast'"
        )
    )


def downsample_timeline(
    series: DataFrame, forecast: DataFrame, step: int = 3
) -> DataFrame:
    """Return every ``step``-th actual point followed by the full forecast, numbered for charting."""
    if step < 1:
        raise ValueError(f"step must be at least 1, got {step}")
    timeline = actual_vs_forecast(series.filter(col("day_index") % step == 0), forecast)
    point_no = row_number().over(Window.orderBy("full_date")) - 1
    return timeline.select(point_no.alias("point_no"), "*")


def forecast_by_country(sales: Sales, days: int = FORECAST_DAYS) -> DataFrame:
    """Fit a trend per country and extrapolate it from that country's last sale date."""
    customer_revenue = sales.lines.groupBy("customer_key", "full_date").agg(
        F.sum("line_revenue").alias("line_revenue")
    )
    daily = compute_daily_revenue(
        sales.with_customer(customer_revenue, "country", even=True), "country"
    )
    fits = fit_trend(index_series(daily, "country"), "country")
    forecast = predict_ahead("horizon").value().alias("forecasted_revenue")
    return _with_horizon(fits, days).select("country", "horizon", "full_date", forecast)


def describe_fits(fits: DataFrame, *key_cols: str) -> DataFrame:
    """Return each fit's unrounded statistics and its prediction for the next sale date."""
    return fits.select(
        *key_cols,
        col("sale_days").cast("int"),
        compute_slope().value().alias("slope_per_day"),
        predict_at("0").value().alias("intercept"),
        "r2_score",
        predict_ahead("1").value().alias("next_revenue"),
    )


def product_revenue_trends(sales: Sales) -> DataFrame:
    """Fit a revenue trend for each product over the dates on which it sold."""
    series = index_series(
        compute_daily_revenue(sales.lines, "product_key"), "product_key"
    )
    fits = sales.with_product(fit_trend(series, "product_key"), "stock_code", even=True)
    return describe_fits(fits, "stock_code")


def backtest_forecast(series: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Backtest the forecast at each month-end cutoff and return its error metrics.

    Cumulative sums give the fit as of every date in one pass. A day without sales counts as 0.
    """
    series = materialize(series)
    date_window = Window.orderBy("full_date")
    fits = series.select(
        col("full_date").alias("last_date"),
        *(
            agg.over(date_window).alias(name)
            for name, agg in build_trend_aggregates().items()
        ),
        (month_start(lead("full_date").over(date_window)) > col("full_date")).alias(
            "ends_month"
        ),
        datediff(F.max("full_date").over(Window.partitionBy()), "full_date").alias(
            "days_left"
        ),
    )
    forecasts = _with_horizon(
        fits.filter(col("ends_month") & (col("days_left") >= days)), days
    )
    error = predict_ahead("horizon").value() - coalesce("daily_revenue", lit(0))
    errors = forecasts.join(series.drop("day_index"), "full_date", "left").select(
        col("last_date").alias("cutoff_date"),
        col("sale_days").cast("int").alias("train_days"),
        error.alias("error"),
    )
    return errors.groupBy("cutoff_date", "train_days").agg(
        avg("error").alias("bias"),
        avg(F.abs("error")).alias("mae"),
        sqrt(avg(F.pow("error", 2))).alias("rmse"),
    )


def unusual_days(sales: Sales, threshold: float = 3.0) -> DataFrame:
    """Return days more than ``threshold`` standard deviations from the trend, each with its top customer."""
    global_window = Window.partitionBy()
    trend_aggregates = {
        name: agg.over(global_window) for name, agg in build_trend_aggregates().items()
    }
    outliers = (
        build_revenue_series(sales)
        .withColumns(trend_aggregates)
        .select(
            "full_date",
            "daily_revenue",
            predict_at("day_index").value().alias("trend_revenue"),
        )
        .withColumn("residual", expr("daily_revenue - trend_revenue"))
        .withColumn("deviation", stddev_pop("residual").over(global_window))
        .withColumn("z_score", try_divide("residual", "deviation"))
        .filter((col("deviation") >= _MIN_DEVIATION) & (F.abs("z_score") > threshold))
    )
    day_cols = ["full_date", "daily_revenue", "trend_revenue", "z_score"]
    # Broadcast the outliers (at most one row per date) so only their lines are grouped by customer.
    customer_revenue = (
        sales.lines.join(broadcast(outliers), "full_date")
        .groupBy(*day_cols, "customer_key")
        .agg(sum_revenue())
    )
    order = [desc("revenue"), col("customer_id").cast("bigint")]
    customers = sales.with_customer(customer_revenue, "customer_id", even=True)
    return top_n_per_group(customers, ["full_date"], order, 1).selectExpr(
        *day_cols, "customer_id AS top_customer_id", "revenue AS top_customer_revenue"
    )


def forecast_by_weekday(daily: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Forecast revenue using a shared slope over calendar days and an intercept per weekday.

    The least-squares slope is fitted to the pooled within-weekday deviations, and each weekday's
    line passes through that weekday's mean. The forecast is null for a weekday with no sales history.
    """
    weekday_stats = daily.groupBy(weekday("full_date").alias("weekday")).agg(
        expr("avg(unix_date(full_date)) AS day"),
        expr("avg(double(daily_revenue)) AS revenue"),
        expr("regr_sxy(daily_revenue, unix_date(full_date)) AS sxy"),
        expr("regr_sxx(daily_revenue, unix_date(full_date)) AS sxx"),
        F.max("full_date").alias("last_date"),
    )
    model = weekday_stats.selectExpr(
        "coalesce(try_divide(sum(sxy), sum(sxx)), 0) AS slope",
        "map_from_entries(collect_list(struct(weekday, struct(day, revenue)))) AS means",
        "max(last_date) AS last_date",
    )
    return (
        _with_horizon(model.filter("last_date IS NOT NULL"), days)
        .withColumn("mean", try_element_at("means", weekday("full_date")))
        .select(
            "full_date",
            day_name("full_date").alias("day_name"),
            expr(
                "mean.revenue + slope * (unix_date(full_date) - mean.day) AS forecasted_revenue"
            ),
        )
    )
