"""Helpers for building and checking small synthetic corpora."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "É é K K     😀😀 \x00 \x1f",
    "...",
    "a\n\na\n \n \na",
]

# Names that the operators use for temporary columns, plus two that need quoting.
CONFLICTING_COLUMNS = [
    *"_row _salt _fields _findings _group _limits _ring _laps _piece _offset _match _terms _key".split(),
    *"row node document group piece lot offset limits count first start terms".split(),
    "with space",
    "with.dot",
]


def table(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Build a DataFrame from tuples, padding missing trailing fields with nulls."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(3)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def assert_conflicting_columns_preserved(df: DataFrame, *extra_columns: str) -> None:
    rows = df.collect()
    assert rows
    assert all(
        row[name] == "mine"
        for row in rows
        for name in [*CONFLICTING_COLUMNS, *extra_columns]
    )


def generate_text(
    rng: random.Random, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_normalized(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
