"""Analytical reports on flights and status events. Each takes DataFrames and returns a DataFrame."""
