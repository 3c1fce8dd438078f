"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task's memory. This module builds a
histogram first, then looks up the target ranks in its cumulative counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, rint, struct, when

from airside.functions.numbers import or_zero
from airside.operators.ordered import with_preceding_aggregates
from airside.sources.scratch import materialize

# Cumulative counts are computed in value buckets of this width, which suits values in minutes.
_BUCKET_WIDTH = 16


def value_counts(
    df: DataFrame, keys: Sequence[str], value: Column, *extra_aggs: Column
) -> DataFrame:
    """Materialize a histogram with the ``occurrences`` of each non-null ``value`` per group, plus ``extra_aggs``."""
    grouped = df.filter(value.isNotNull()).groupBy(*keys, value.alias("value"))
    return materialize(grouped.agg(count("*").alias("occurrences"), *extra_aggs))


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    *extra_aggs: Column
) -> DataFrame:
    """Compute the total ``occurrences``, named quantiles and ``extra_aggs`` for each group of a histogram.

    Quantile q of n sorted values lies at position (n - 1) q, interpolated linearly between adjacent values. Null keys
    form groups, and a value may appear in several rows of its group.
    """
    value = col("value")
    occurrences = col("occurrences")
    keyed = histogram.withColumn("group", struct(*keys)).drop(*keys)
    sizes = keyed.groupBy("group").agg(F.sum(occurrences).alias("size"))
    ranked = with_preceding_aggregates(
        keyed,
        ["group"],
        ["value"],
        rint(value / _BUCKET_WIDTH),
        F.sum,
        before=occurrences,
    )

    def value_at(rank: Column) -> Column:
        return F.max(when(or_zero("before") <= rank, value))

    def interpolate_quantile(fraction: float) -> Column:
        position = (col("size") - 1) * fraction
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    aggs = [
        interpolate_quantile(fraction).alias(name)
        for name, fraction in quantiles.items()
    ]
    result = (
        ranked.join(sizes, "group")
        .groupBy("group")
        .agg(F.max("size").alias("occurrences"), *aggs, *extra_aggs)
    )
    return result.select("group.*", "*").drop("group")
