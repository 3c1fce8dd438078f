"""Readers and writers for CSV folders, Parquet tables, the database and the status topic."""
