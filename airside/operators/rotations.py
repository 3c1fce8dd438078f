"""Track aircraft rotations by linking each leg to the same aircraft's previous leg."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from airside.functions.text import has_text
from airside.operators.ordered import (
    materialize_with_position,
    position_bucket,
    with_previous_row,
)
from airside.schema import FLIGHT_KEY
from airside.sources.scratch import materialize

# A leg is treated as independent of the previous one if the scheduled ground time exceeds this.
MAX_TURNAROUND_MINUTES = 360


def aircraft_legs(timed_flights: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return non-cancelled flights that have a tail number, with a ``position`` in each aircraft's schedule order."""
    legs = timed_flights.filter(~col("is_cancelled") & has_text(col("tail_number")))
    order_by = ("tail_number", "sched_dep", *FLIGHT_KEY)
    return materialize_with_position(
        legs.select(*order_by, "sched_arr", *required_cols), order_by
    )


def with_previous_leg(
    legs: DataFrame, extra_cols: Sequence[str] = (), **running_max_exprs: Column
) -> DataFrame:
    """Add a ``previous`` struct with the position, dest, sched_arr and ``extra_cols`` of the aircraft's previous leg.

    Hot keys, such as a placeholder tail number on a third of all legs, are spread over many tasks like any other rows.
    ``running_max_exprs`` is passed to `with_previous_row` as ``highest``.
    """
    lag_cols = ["dest", "sched_arr", *extra_cols]
    return with_previous_row(
        legs,
        ["tail_number"],
        ["position"],
        position_bucket(),
        lag_cols,
        **running_max_exprs
    )


def with_previous_leg_among(
    legs: DataFrame, condition: Column, extra_cols: Sequence[str]
) -> DataFrame:
    """Apply `with_previous_leg` to legs matching ``condition``. ``previous`` is null unless that leg matches too.

    Non-matching legs are shuffled only if they are last in their bucket. Positions are consecutive within a bucket,
    so a gap reveals a filtered-out leg, and a bucket's first leg is always paired with its immediate predecessor.
    """
    position = col("position")
    buckets = legs.groupBy(position_bucket()).agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    bounds = buckets.collect()
    filtered = legs.withColumn("chosen", condition).filter(
        col("chosen") | position.isin([row.last for row in bounds])
    )
    is_consecutive = (col("previous.position") == position - 1) | position.isin(
        [row.first for row in bounds]
    )
    previous = when(
        is_consecutive & col("previous.chosen"), col("previous").dropFields("chosen")
    )
    return (
        with_previous_leg(filtered, [*extra_cols, "chosen"])
        .filter("chosen")
        .withColumn("previous", previous)
        .drop("chosen")
    )


def planned_ground_minutes() -> Column:
    """Return the scheduled minutes between the previous leg's arrival and this leg's departure."""
    return col("sched_dep") - col("previous.sched_arr")


def is_turnaround() -> Column:
    """Check whether a leg is scheduled to depart from the previous leg's destination within the turnaround limit."""
    connects = (
        col("previous.dest") == col("origin")
    ) & planned_ground_minutes().between(0, MAX_TURNAROUND_MINUTES)
    return coalesce(connects, lit(False))


def resolve_chains(df: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Solve the recurrence ``amount = own amount + weight * parent's amount`` along chains of any length.

    Each row has a unique ``position``, a ``weight`` and a nullable ``parent`` position. Each iteration folds the
    parent into the row and points it at the grandparent (pointer jumping), so a chain of n rows takes log n joins.
    Only rows that still have a parent are rewritten.
    """
    current = materialize(df)
    resolved = current.filter("parent IS NULL")
    pending = current.dropna(subset="parent")
    while not pending.isEmpty():
        parent_cols = (
            col("position").alias("parent"),
            struct("parent", "weight", *amount_cols).alias("up"),
        )
        parents = resolved.unionByName(pending).select(*parent_cols)
        updated = pending.join(parents, "parent").withColumns(
            {
                **{
                    name: col(name) + col("weight") * col("up")[name]
                    for name in amount_cols
                },
                "weight": col("weight") * col("up.weight"),
                "parent": col("up.parent"),
            }
        )
        current = materialize(updated.drop("up"))
        resolved = resolved.unionByName(current.filter("parent IS NULL"))
        pending = current.dropna(subset="parent")
    return resolved
