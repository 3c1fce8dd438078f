"""Salted joins that keep partitions balanced when the join key is skewed.

The skewed side is salted, and each lookup row is replicated only to the salts that occur for its key. A key with one
row needs one copy, while a hot key is spread over all shuffle partitions. To match null keys, wrap them in a struct.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from airside.session import get_shuffle_partitions
from airside.sources.scratch import Step

MAX_BROADCAST_BYTES = 4 << 20

_MAX_FILTER_WORDS = MAX_BROADCAST_BYTES // 8


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def deterministic_salt(spark: SparkSession, *cols: Column | str) -> Column:
    """Hash ``cols`` to a salt below the shuffle partition count, so task retries produce the same salt."""
    return pmod(xxhash64(*cols), lit(get_shuffle_partitions(spark))).cast("int")


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: Column | str,
    having: Column | None = None,
    **aggs: Column,
) -> DataFrame:
    """Add aggregates over all rows with the same ``key``, and keep only the groups that satisfy ``having``.

    ``salt_by`` must vary within a group. The input is read twice, so it should be materialized.
    """
    salted_df, salt_col = _add_salt(df, salt_by)
    agg_exprs = [agg.alias(name) for name, agg in aggs.items()]
    group_totals = salted_df.groupBy(key).agg(
        collect_set(salt_col).alias(salt_col), *agg_exprs
    )
    if having is not None:
        group_totals = group_totals.filter(having)
    return _join_by_salt(salted_df, group_totals, key, salt_col, "inner")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may have hot keys, to the unskewed ``lookup_df``. The keys of ``df`` are read twice."""
    salted_df, salt_col = _add_salt(df, salt_by)
    salts_by_key = salted_df.groupBy(key).agg(collect_set(salt_col).alias(salt_col))
    return _join_by_salt(
        salted_df, lookup_df.join(salts_by_key.hint("merge"), key), key, salt_col, how
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: Step,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast ``lookup`` to avoid a shuffle if it fits in ``max_bytes``; otherwise use `salted_join`."""
    if lookup.size_in_bytes() <= max_bytes:
        return df.join(broadcast(lookup.rows), key, how)
    return salted_join(df, lookup.rows, key, salt_by, how)


def bloom_filter_predicate(table: Step, column: str) -> Column:
    """Build a Bloom filter predicate from a materialized column, to avoid most of a join's shuffle.

    It matches every value in the column, plus a few false positives. Each value sets three bits in one 64-bit word.
    The filter is capped at `MAX_BROADCAST_BYTES`, so a very large table only raises the false positive rate.
    """
    return possibly_in(
        table.rows, column, column, min(table.count + 1, _MAX_FILTER_WORDS)
    )


def possibly_in(
    df: DataFrame, column: str, probe_expr: str, num_words: int = _MAX_FILTER_WORDS
) -> Column:
    """Like `bloom_filter_predicate`, but for unmaterialized input. ``probe_expr`` is the SQL expression to look up."""

    def word_index(expr: str) -> Column:
        return pmod(shiftright(xxhash64(F.expr(expr)), 18), lit(num_words)).cast("int")

    def bit_mask(expr: str) -> Column:
        return F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(xxhash64({expr}), {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )

    zero_words = df.sparkSession.range(num_words).select(
        col("id").cast("int"), lit(0).cast("long")
    )
    masks = df.select(
        word_index(column).alias("word"), bit_mask(column).alias("bits")
    ).union(zero_words)
    filter_words = masks.groupBy("word").agg(bit_or("bits").alias("bits"))
    bitmap = filter_words.agg(
        sort_array(collect_list(struct("word", "bits")))["bits"]
    ).scalar()
    return (
        get(bitmap, word_index(probe_expr))
        .bitwiseAND(bit_mask(probe_expr))
        .eqNullSafe(bit_mask(probe_expr))
    )


def _add_salt(df: DataFrame, salt_by: Column | str) -> tuple[DataFrame, str]:
    salt_col = unique_column_name(df, "salt")
    return (
        df.withColumn(salt_col, deterministic_salt(df.sparkSession, salt_by)),
        salt_col,
    )


def _join_by_salt(
    salted_df: DataFrame, lookup_df: DataFrame, key: str, salt_col: str, how: str
) -> DataFrame:
    """Explode the salts in ``lookup_df`` and sort-merge join on the key and salt.

    Spark's size estimates don't account for exploded rows, so without the hint it may broadcast a large side.
    """
    return salted_df.join(
        lookup_df.withColumn(salt_col, explode(salt_col)).hint("merge"),
        [key, salt_col],
        how,
    ).drop(salt_col)
