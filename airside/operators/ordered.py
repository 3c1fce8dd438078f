"""Ordered window operations on groups that may be too large for one task.

A regular window processes each group in a single task. Here a group is split into *buckets* along its sort order.
The window runs within each bucket, and one summary row per bucket carries state forward to later buckets.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from airside.sources.scratch import materialize

_PIECE_BITS = 18


def with_position(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a unique ``position`` that increases, with gaps, along ``order_by``. Only identical rows may tie.

    Range partitioning distributes the rows evenly regardless of their values. The ranges are resampled on each
    evaluation, so cache or materialize the result before reading it twice.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("position", monotonically_increasing_id())


def materialize_with_position(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Apply `with_position` and materialize the result in a scratch table."""
    return materialize(with_position(rows, order_by))


def position_bucket() -> Column:
    """Return a bucket ID that splits `with_position` output into at most 262,144 consecutive rows per bucket."""
    return shiftright("position", _PIECE_BITS)


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket_expr: Column,
    agg_func: Callable[[str], Column],
    **values: Column,
) -> DataFrame:
    """Aggregate each named value over all preceding rows in the group. The first row gets null.

    ``agg_func`` is ``F.sum``, ``F.min`` or ``F.max``. ``bucket_expr`` must be non-decreasing along ``order_by``.
    The input is read twice, so it should be materialized.
    """

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
            for name in values
        }

    bucketed = rows.withColumns({**values, "_piece": bucket_expr, "_own": lit(True)})
    summaries = bucketed.groupBy(*keys, "_piece").agg(
        *[agg_func(name).alias(name) for name in values]
    )
    carryover = summaries.withColumns(
        aggregate_preceding(Window.partitionBy(*keys).orderBy("_piece"))
    )
    carryover = carryover.dropna("all", subset=list(values)).withColumn(
        "_own", lit(False)
    )
    return (
        bucketed.unionByName(carryover, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*keys, "_piece").orderBy("_own", *order_by)
            )
        )
        .filter("_own")
        .drop("_piece", "_own")
    )


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket_expr: Column,
    lag_cols: Sequence[str],
    **highest: Column,
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``order_by`` and ``lag_cols``, null for a group's first row.

    ``bucket_expr`` and ``rows`` have the same requirements as in `with_preceding_aggregates`. The struct is built after
    the shuffle and sort, so no column goes through them twice. Each expression in ``highest`` may reference it, and is
    added as a running maximum within the group's bucket, including the current row, without an extra shuffle.
    """
    struct_cols = [*order_by, *lag_cols]
    bucketed = rows.withColumns({"_piece": bucket_expr, "_own": lit(True)})
    last_row = F.max(
        struct(*[name for name in dict.fromkeys(struct_cols) if name not in keys])
    )
    summaries = bucketed.groupBy(*keys, "_piece").agg(last_row.alias("_last"))
    carryover = summaries.withColumn(
        "_last", lag("_last").over(Window.partitionBy(*keys).orderBy("_piece"))
    )
    carryover = carryover.filter("_last IS NOT NULL").select(
        *keys, "_piece", "_last.*", lit(False).alias("_own")
    )

    bucket_window = Window.partitionBy(*keys, "_piece").orderBy("_own", *order_by)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    previous_row = struct(
        *[lag(name).over(bucket_window).alias(name) for name in struct_cols]
    )
    return (
        bucketed.unionByName(carryover, allowMissingColumns=True)
        .withColumn(
            "previous", when(lag("_own").over(bucket_window).isNotNull(), previous_row)
        )
        .filter("_own")
        .withColumns(
            {name: F.max(value).over(running_window) for name, value in highest.items()}
        )
        .drop("_piece", "_own")
    )
