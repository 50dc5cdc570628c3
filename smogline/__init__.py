"""Spark analytics for hourly air-quality monitoring networks."""

__version__ = "0.1.0"
