"""Test that queries with a SQL specification match its results in DuckDB."""

import duckdb
import pytest

from airside.llm import queries
from airside.specifications import load_specification
from tests.comparison import sort_rows, collect_sorted_rows


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.near_duplicates])
def test_query_matches_sql_specification(spark, samples, query):
    data_dir = samples / "sf0.01"
    result_df = query(spark, str(data_dir))
    with duckdb.connect() as connection:
        for table_name in ("pages", "documents"):
            connection.read_parquet(
                str(data_dir / f"{table_name}.parquet")
            ).create_view(table_name)
        expected = connection.sql(load_specification("llm", query.__name__))
        assert (result_df.columns, collect_sorted_rows(result_df)) == (
            expected.columns,
            sort_rows(expected.fetchall()),
        )
