"""Replay historical data through a streaming job for backfills or testing."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, rand
from pyspark.sql.streaming import StreamingQuery

# Arrival values sampled per delivery to estimate range boundaries. All rows are delivered regardless of sample size.
_SAMPLES_PER_DELIVERY = 200

# History sorted by arrival is written as a few large files. Small row groups let a batch still split them evenly.
_SPLITTABLE_WRITE_OPTIONS = {"parquet.block.row.count.limit": "50000"}


def replay(
    history_df: DataFrame,
    arrival_col: str,
    landing_path: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_deliveries: int = 3,
) -> None:
    """Replay ``history_df`` through a streaming job in similarly sized deliveries ordered by ``arrival_col``.

    Each delivery is written to ``landing_path``. The job then resumes from its checkpoint and runs until it has
    caught up. This preserves delivery order without relying on file system timestamps.
    """
    reader = history_df.sparkSession.readStream.schema(history_df.schema)
    for predicate in build_delivery_filters(history_df, arrival_col, num_deliveries):
        history_df.filter(predicate).write.options(**_SPLITTABLE_WRITE_OPTIONS).mode(
            "append"
        ).parquet(landing_path)
        start_job(reader.parquet(landing_path)).awaitTermination()


def build_delivery_filters(
    history_df: DataFrame, arrival_col: str, num_deliveries: int
) -> list[Column]:
    """Build ascending range filters on ``arrival_col``. Each row matches exactly one, and nulls match the first."""
    column = col(arrival_col)
    sample = (
        history_df.select(column)
        .dropna()
        .orderBy(rand(seed=0))
        .take(num_deliveries * _SAMPLES_PER_DELIVERY)
    )
    values = sorted(value for (value,) in sample)
    bounds = sorted(
        {
            values[len(values) * i // num_deliveries]
            for i in range(1, num_deliveries)
            if values
        }
    )
    if not bounds:
        return [lit(True)]
    inner_filters = [
        (column >= lower) & (column < upper) for lower, upper in pairwise(bounds)
    ]
    return [
        column.isNull() | (column < bounds[0]),
        *inner_filters,
        column >= bounds[-1],
    ]
