"""Retail replenishment planning on Spark: demand, reorder policy, forecasts, alerts and backtests."""

__version__ = "0.1.0"
