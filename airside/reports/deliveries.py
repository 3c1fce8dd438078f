"""Data quality reports on raw input files: missing values, header drift, duplicates and late-arriving data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from airside.functions.calendar import month_index
from airside.functions.numbers import or_zero, parse_number
from airside.functions.text import (
    csv_field_count,
    csv_header_names,
    has_text,
    is_blank,
    concat_matching_names,
)
from airside.operators.cleaning import cast_flight_columns, split_valid
from airside.operators.enrichment import filter_valid_dates, with_calendar
from airside.operators.skew import bloom_filter_predicate
from airside.schema import (
    FLIGHT_COLUMNS,
    FLIGHT_NON_KEY_COLUMNS,
    FLIGHT_KEY,
    MONTH_KEY,
    NUMERIC_COLUMNS,
)
from airside.sources.scratch import Step


def column_profile(raw_df: DataFrame) -> DataFrame:
    """Profile each raw flight column: null, empty and distinct counts, maximum length and numeric range.

    Values are pre-aggregated, so each distinct string is shuffled, measured and parsed once.
    """
    value = col("value")
    row_count = col("count")
    is_numeric = col("column_name").isin(*NUMERIC_COLUMNS)
    value_counts = (
        raw_df.unpivot([], list(FLIGHT_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count null row per column so that every column appears even if the input is empty.
    zero_counts = raw_df.sparkSession.tvf.explode(lit(list(FLIGHT_COLUMNS))).selectExpr(
        "*", "NULL", "0L"
    )

    def count_rows_where(condition: Column) -> Column:
        return or_zero(F.sum(when(condition, row_count)))

    return (
        value_counts.union(zero_counts)
        .withColumn("number", when(is_numeric, parse_number("value")))
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(value == "").alias("empty_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            when(
                is_numeric, count_rows_where(has_text(value) & col("number").isNull())
            ).alias("unreadable_rows"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def header_drift(lines: DataFrame) -> DataFrame:
    """Compare each file's header to the expected flight columns and count lines with a mismatched field count.

    ``lines`` has file_name, line_no and line_text. Lines are pre-aggregated by field count, so the header is
    compared with a few counts per file instead of being joined to every line.
    """
    line_text = col("line_text")
    header_names = col("names")
    expected_names = lit(list(FLIGHT_COLUMNS))
    field_counts = lines.groupBy(
        "file_name", csv_field_count(line_text).alias("fields")
    ).agg(
        count_if(~is_blank(line_text)).alias("lines"),
        F.min(struct("line_no", "line_text")).alias("first"),
    )
    file_stats = field_counts.groupBy("file_name").agg(
        F.min("first")["line_text"].alias("header"),
        F.sum("lines").alias("lines"),
        min_by("lines", "first.line_no").alias("as_wide_as_header"),
    )
    extra_names = F.filter(
        header_names, lambda name: (name != "") & ~array_contains(expected_names, name)
    )
    return file_stats.withColumn("names", csv_header_names(col("header"))).select(
        "file_name",
        size(header_names).alias("header_fields"),
        array_join(array_except(expected_names, header_names), ",").alias(
            "missing_columns"
        ),
        array_join(extra_names, ",").alias("extra_columns"),
        (
            array_intersect(header_names, expected_names)
            != array_intersect(expected_names, header_names)
        ).alias("reordered"),
        (col("lines") - (~is_blank(col("header"))).cast("int")).alias("data_lines"),
        (col("lines") - col("as_wide_as_header")).alias("ragged_lines"),
    )


def duplicate_conflicts(raw_df: DataFrame) -> DataFrame:
    """Find flights with multiple valid reports and list the columns in which those reports differ.

    A first pass over only the key columns finds the few duplicate keys. A Bloom filter on those keys selects the
    candidate reports without a join, and exact duplicates are aggregated before the shuffle to avoid skew.
    """
    valid_df, _ = split_valid(cast_flight_columns(raw_df, keep=["source_file"]))
    # Wrap each value in a struct so that min and max do not ignore nulls.
    conflict_flags = {
        name: F.min(struct(name)) != F.max(struct(name))
        for name in FLIGHT_NON_KEY_COLUMNS
    }
    flight_key = struct(*FLIGHT_KEY).alias("flight")
    hashed_df = valid_df.withColumn("key_hash", xxhash64(*FLIGHT_KEY))
    duplicate_keys = Step(
        hashed_df.groupBy("key_hash").count().filter(col("count") > 1)
    )
    candidates = hashed_df.filter(bloom_filter_predicate(duplicate_keys, "key_hash"))
    report_counts = duplicate_keys.followed_by(
        candidates.groupBy(flight_key, *FLIGHT_NON_KEY_COLUMNS, "source_file").count()
    ).rows
    source_stats = report_counts.groupBy("flight").agg(
        F.sum("count").alias("reports"), count_distinct("source_file").alias("files")
    )
    version_stats = (
        report_counts.select("flight", *FLIGHT_NON_KEY_COLUMNS)
        .distinct()
        .groupBy("flight")
        .agg(
            count("*").alias("versions"),
            concat_matching_names(conflict_flags).alias("differing_columns"),
        )
    )
    conflicts = source_stats.filter(col("reports") > 1).join(version_stats, "flight")
    return conflicts.select(
        "flight.*", "reports", "versions", "files", "differing_columns"
    )


def late_reports(raw_df: DataFrame) -> DataFrame:
    """Count valid reports by flight month and delivery lag in months, to show how long late data keeps arriving.

    A file's month is the most frequent flight month among its reports (latest on ties), regardless of the file name.
    """
    valid_df, _ = split_valid(cast_flight_columns(raw_df, keep=["source_file"]))
    flight_month = month_index(col("year"), col("month"))
    file_month = max_by(flight_month, struct("count", flight_month)).over(
        Window.partitionBy("source_file")
    )
    month_window = Window.partitionBy(*MONTH_KEY)
    cumulative_reports = F.sum("reports").over(month_window.orderBy("months_late"))
    return (
        filter_valid_dates(with_calendar(valid_df))
        .groupBy("source_file", *MONTH_KEY)
        .count()
        .withColumn("months_late", file_month - flight_month)
        .groupBy(*MONTH_KEY, "months_late")
        .agg(F.sum("count").alias("reports"))
        .withColumn(
            "share_by_then", cumulative_reports / F.sum("reports").over(month_window)
        )
    )
