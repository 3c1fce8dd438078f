"""Batch jobs that write their results: the ETL from CSV files to published summaries, and table maintenance."""
