"""From raw flight reports to one typed, valid row per flight."""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, xxhash64

from airside.functions.numbers import parse_number
from airside.functions.text import has_text
from airside.operators.skew import possibly_in
from airside.schema import (
    FLIGHT_COLUMNS,
    FLIGHT_NON_KEY_COLUMNS,
    FLIGHT_KEY,
    NUMERIC_COLUMNS,
)
from airside.sources import files

# Up to this much Parquet, about a million reports, sorting them all takes no more than 400 MB even in one task.
MAX_SORTED_BYTES = 16 << 20

# The filter of repeated flights gets a 64-bit word per 2 KB of Parquet, about 130 reports, and takes 4 to 32 MB.
_BYTES_PER_FILTER_WORD = 2 << 10
_MIN_FILTER_WORDS = 1 << 19
_MAX_FILTER_WORDS = 1 << 22

_KEY_HASH = f"xxhash64({', '.join(FLIGHT_KEY)})"


def cast_flight_columns(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The flight columns in table order, followed by ``keep``. Absent columns and unreadable numbers are null."""
    present = {name.lower(): name for name in raw.columns}
    text = [
        f"`{present[name]}`" if name in present else "NULL" for name in FLIGHT_COLUMNS
    ]
    as_text = [
        f"CAST({value} AS STRING) AS {name}"
        for name, value in zip(FLIGHT_COLUMNS, text)
    ]
    return raw.selectExpr(*as_text, *keep).withColumns(
        {name: parse_number(name) for name in NUMERIC_COLUMNS}
    )


def rule_violations() -> dict[str, Column]:
    """For each validation rule, whether a converted report breaks it. None of them is ever null."""
    return {
        "no_origin": ~has_text(col("origin")),
        "no_dest": ~has_text(col("dest")),
        "no_date": col("flightdate").isNull(),
        "bad_distance": coalesce(col("distance") <= 0, lit(False)),
    }


def split_valid(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid and the rejected reports. Each converted report is in exactly one of the two."""
    rejected = reduce(or_, rule_violations().values())
    return reports.filter(~rejected), reports.filter(rejected)


def group_by_flight(reports: DataFrame) -> GroupedData:
    """Group by the flight key, nulls counting as equal.

    Aggregates over structs are computed by sorting. The leading hash lets that sort compare one number per
    row, instead of six texts that mostly begin alike.
    """
    return reports.groupBy(xxhash64(*FLIGHT_KEY).alias("key_hash"), *FLIGHT_KEY)


def is_contested(rows: DataFrame, rivals: DataFrame | None = None) -> Column:
    """A test on the flight key for the rows that must be compared with others. The rest need no sort or shuffle.

    It passes every flight that is among the ``rivals``, or without those every flight with several ``rows``. They are
    found in a pass over the keys alone and kept in a Bloom filter, so some other flights pass too. All pass unless the
    rows come from a large Parquet table, since only there the further scans pay. The filter of repeated flights grows
    with the table, or it would fill up and pass an ever larger share of the others.
    """
    if _parquet_bytes(rows, up_to=MAX_SORTED_BYTES + 1) <= MAX_SORTED_BYTES:
        return lit(True)
    if rivals is not None:
        return possibly_in(rivals, _KEY_HASH, _KEY_HASH)
    repeated = (
        rows.groupBy(expr(_KEY_HASH).alias("key_hash")).count().filter("count > 1")
    )
    words = (
        _parquet_bytes(rows, up_to=_MAX_FILTER_WORDS * _BYTES_PER_FILTER_WORD)
        // _BYTES_PER_FILTER_WORD
    )
    return possibly_in(repeated, "key_hash", _KEY_HASH, max(words, _MIN_FILTER_WORDS))


def deduplicate(
    valid: DataFrame, needed: Collection[str] = FLIGHT_COLUMNS
) -> DataFrame:
    """The flight key and the ``needed`` columns of each flight's smallest report, and its number of ``reports``.

    Reports compare column by column in table order, so the survivor doesn't depend on the order of the input,
    and columns after the last needed one can't matter: they are neither read nor shuffled. Copies collapse
    within each task before the shuffle, so a flight reported a billion times is no burden. In a large table, a
    flight's only report stays in the task that read it.
    """
    deciding = max(
        (
            FLIGHT_NON_KEY_COLUMNS.index(name) + 1
            for name in needed
            if name not in FLIGHT_KEY
        ),
        default=0,
    )
    reports = count("*").alias("reports")
    if not deciding:
        return valid.groupBy(*FLIGHT_KEY).agg(reports)
    contested = is_contested(valid)
    packed = valid.filter(contested).select(
        *FLIGHT_KEY, struct(*FLIGHT_NON_KEY_COLUMNS[:deciding]).alias("details")
    )
    survivors = group_by_flight(packed).agg(F.min("details").alias("details"), reports)
    kept = [name for name in FLIGHT_COLUMNS if name in FLIGHT_KEY or name in needed]
    only_reports = valid.filter(~contested).selectExpr(*kept, "1L AS reports")
    return only_reports.union(
        survivors.select("*", "details.*").selectExpr(*kept, "reports")
    )


def clean(raw: DataFrame, needed: Collection[str] = FLIGHT_COLUMNS) -> DataFrame:
    """Convert, validate and deduplicate raw reports."""
    valid, _ = split_valid(cast_flight_columns(raw))
    return deduplicate(valid, needed).drop("reports")


def _parquet_bytes(rows: DataFrame, up_to: int) -> int:
    """The size of the Parquet files behind the rows. Once it reaches ``up_to``, that is the answer."""
    paths = (
        []
        if rows.isStreaming
        else [
            files.path_of(uri) for uri in rows.inputFiles() if uri.endswith(".parquet")
        ]
    )
    total = 0
    for path in paths:
        total += files.size_in_bytes(rows.sparkSession, path)
        if total >= up_to:
            return up_to
    return total
