"""Retail sales analytics on Spark: warehouse loading, reports, segments, rules and forecasts."""

__version__ = "0.1.0"
