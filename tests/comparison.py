"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same dataset."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from airside.dataset import SOURCE_SCHEMAS


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, with timestamps as naive UTC regardless of the system time zone."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sort_rows(zip(*columns))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats are compared last so that rounding errors don't affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, None if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted((tuple(map(_to_naive_utc, row)) for row in rows), key=sort_key)


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a dataset directory and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], sort_rows(
            result.fetchall()
        )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted lists of rows are equal, comparing floats to nine significant digits."""
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    column_names, expected = run_sql(query, data_dir)
    assert df.columns == column_names
    assert_same_rows(collect_sorted_rows(df), expected)


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted


def _to_naive_utc(value: object) -> object:
    return (
        value.replace(tzinfo=None) - value.utcoffset()
        if isinstance(value, datetime) and value.tzinfo
        else value
    )
