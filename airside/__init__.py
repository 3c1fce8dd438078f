"""Airline operations analytics on Spark: batch loads, live status streams, reports and delay models."""

__version__ = "0.1.0"
