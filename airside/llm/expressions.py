"""Text and array column expressions shared by several operators. All of them run in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    zip_with,
)

from airside.operators.skew import unique_column_name

WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

_SCAN_CHUNK = 256


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it at each use in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than or equal to ``value``, using binary search."""

    def binary_search(target: Column) -> Column:
        def advance(count: Column, bit: Column) -> Column:
            next_count = count + call_function("shiftleft", lit(1), bit)
            return when(
                get(sorted_array, next_count - 1) <= target, next_count
            ).otherwise(count)

        return aggregate(
            sequence(log2(size(sorted_array) + 1).cast("int"), lit(0)), lit(0), advance
        )

    return let(value, binary_search)


def cumulative_aggregate(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the inclusive running sum or maximum of an array of non-negative integers.

    Appending to an array copies it, so the scan runs in chunks to avoid quadratic time on long arrays.
    """
    zero = lit(0).cast("long")

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: concat(acc, array(combine(element_at(acc, -1), x))),
        )

    def split_into_chunks(values: Column) -> Column:
        chunk_starts = sequence(
            lit(1), greatest(size(values), lit(1)), lit(_SCAN_CHUNK)
        )
        return transform(
            chunk_starts, lambda start: F.slice(values, start, _SCAN_CHUNK)
        )

    def scan_chunks(chunks: Column) -> Column:
        chunk_totals = transform(
            chunks,
            lambda chunk: aggregate(
                chunk, zero, lambda left, right: combine(left, right)
            ),
        )
        return let(
            scan(chunk_totals, zero),
            lambda initial_values: transform(
                chunks,
                lambda chunk, i: F.slice(
                    scan(chunk, initial_values[i]), 2, _SCAN_CHUNK
                ),
            ),
        )

    return flatten(let(let(numbers, split_into_chunks), scan_chunks))


def regex_match_spans(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = length
) -> Column:
    """Return the leftmost non-overlapping regex matches, each with its ``value``, ``start`` and exclusive ``end``.

    Offsets are in the units of ``length_fn``, which counts code points by default. The pattern must not
    match the empty string.
    """

    def build_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        segment_lengths = zip_with(
            gaps, values, lambda gap, value: length_fn(gap) + length_fn(value)
        )
        spans = zip_with(
            values,
            cumulative_aggregate(segment_lengths, lambda left, right: left + right),
            lambda value, end: F.struct(
                (end - length_fn(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), build_spans)


def max_preceding_end(spans: Column) -> Column:
    """Return, for each span in an array, the maximum ``end`` of the preceding spans, or 0 for the first."""
    ends = cumulative_aggregate(spans["end"], greatest)
    return F.slice(concat(array(lit(0).cast("long")), ends), 1, size(spans))
