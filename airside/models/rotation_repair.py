"""Impute missing tail numbers and correct wrong ones using the gaps they leave in aircraft rotations.

An aircraft's scheduled legs are grouped into *segments* (the ``stretch`` column), in which each leg departs from the
previous leg's destination. A *gap* between two segments means the aircraft changed airports without a reported flight.
A leg with no tail number, or a short segment that does not fit its own aircraft's rotation (a *stray*), is reassigned
to the aircraft whose gap it matches at both ends.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from airside.functions.calendar import epoch_minute_to_timestamp
from airside.functions.text import has_text
from airside.operators.ordered import (
    position_bucket,
    with_position,
    with_preceding_aggregates,
)
from airside.operators.rotations import (
    MAX_TURNAROUND_MINUTES,
    planned_ground_minutes,
    with_previous_leg,
)
from airside.schema import FLIGHT_KEY, ROUTE_KEY
from airside.sources.scratch import Step


def repair_rotations(timed_flights: DataFrame, max_stray_legs: int = 3) -> DataFrame:
    """Return every timed flight with its ``reported_tail``, most likely ``tail_number`` and ``repair`` status.

    The status is ``kept``, ``filled`` (was missing), ``corrected`` (one leg with the wrong tail number), ``swapped``
    (up to ``max_stray_legs`` consecutive legs with the wrong tail number) or ``unresolved`` (missing, no matching gap).
    Cancelled legs are included because they explain breaks in the flown rotation.
    """
    sort_cols = ("tail_number", "sched_dep", *FLIGHT_KEY)
    scheduled = timed_flights.select(
        *sort_cols, coalesce("sched_arr", "sched_dep").alias("sched_arr")
    )
    legs = _with_segment_id(Step(with_position(scheduled, sort_cols)))
    segments = legs.groupBy(col("stretch").alias("position"), "tail_number").agg(
        *[
            min_by(name, "position").alias(name)
            for name in ("reporting_airline", "origin", "sched_dep")
        ],
        *[max_by(name, "position").alias(name) for name in ("dest", "sched_arr")],
        count("*").alias("legs"),
    )
    reassignments = _match_segments_to_gaps(Step(segments), max_stray_legs).rows

    reported_tail = col("tail_number")
    is_reassigned = col("moved_to").isNotNull()
    repair_status = (
        when(
            ~has_text(reported_tail),
            when(is_reassigned, "filled").otherwise("unresolved"),
        )
        .when(is_reassigned, when(col("legs") == 1, "corrected").otherwise("swapped"))
        .otherwise("kept")
    )
    return legs.join(reassignments, "stretch", "left").select(
        *FLIGHT_KEY,
        epoch_minute_to_timestamp(col("sched_dep")).alias("sched_dep"),
        reported_tail.alias("reported_tail"),
        coalesce("moved_to", when(has_text(reported_tail), reported_tail)).alias(
            "tail_number"
        ),
        repair_status.alias("repair"),
    )


def _with_segment_id(legs: Step) -> DataFrame:
    """Add ``stretch``, the position of the segment's first leg. A leg with no tail number forms its own segment.

    Segments are detected within each position bucket, reusing the shuffle that pairs consecutive legs. At most one
    segment carries over into a bucket from an earlier one, so a lookup table with one row per bucket fills in the rest.
    """
    is_connected = (col("previous.dest") == col("origin")) & (
        planned_ground_minutes() >= 0
    )
    segment_start = when(has_text(col("tail_number")) & is_connected, None).otherwise(
        col("position")
    )
    segmented_step = legs.followed_by(
        with_previous_leg(legs.rows, stretch=segment_start).drop("previous")
    )
    bucketed_df = segmented_step.rows.withColumn("piece", position_bucket())

    preceding_buckets = (
        Window.partitionBy("tail_number")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = Step(
        bucketed_df.groupBy("tail_number", "piece")
        .agg(
            F.max("stretch").alias("last_start"),
            bool_or(isnull("stretch")).alias("continues"),
        )
        .withColumn("begun_at", F.max("last_start").over(preceding_buckets))
        .filter("continues")
        .select("piece", "begun_at")
    )
    joined_df = bucketed_df.join(broadcast(carryover.rows), "piece", "left")
    return joined_df.select(
        *legs.rows.columns, coalesce("stretch", "begun_at").alias("stretch")
    )


def _match_segments_to_gaps(segments_step: Step, max_stray_legs: int) -> Step:
    """Match candidate segments (short or missing a tail number) to gaps, one to one.

    Each candidate is matched as-of to the most recently opened gap on its airline and route, which avoids a
    many-to-many join. If several candidates match one gap, the earliest is used.
    """
    segments = segments_step.rows
    has_tail = has_text(col("tail_number"))
    is_short = col("legs") <= max_stray_legs
    gaps = _find_rotation_gaps(segments.filter(has_tail), for_strays=False)
    # When two aircraft have swapped segments, their gaps only appear once those segments are excluded.
    gaps = gaps.union(
        _find_rotation_gaps(segments.filter(has_tail & ~is_short), for_strays=True)
    )
    candidates = (
        segments.filter(~has_tail | is_short)
        .withColumnRenamed("position", "stretch")
        .withColumn("stray", has_tail)
    )
    combined_df = candidates.unionByName(gaps, allowMissingColumns=True).dropna(
        subset="reporting_airline"
    )

    match_keys = ["stray", "reporting_airline", *ROUTE_KEY]
    gap = col("gap")
    sorted_step = segments_step.followed_by(
        with_position(combined_df, [*match_keys, "sched_dep", "stretch", "gap"])
    )
    turnaround_before = col("sched_dep") - gap["opens"]
    turnaround_after = gap["closes"] - col("sched_arr")
    return sorted_step.followed_by(
        with_preceding_aggregates(
            sorted_step.rows,
            match_keys,
            ["position"],
            position_bucket(),
            F.max,
            gap=gap,
        )
        .filter(
            col("stretch").isNotNull()
            & ~gap["tail_number"].eqNullSafe(col("tail_number"))
        )
        .filter(
            least(turnaround_before, turnaround_after).between(
                0, MAX_TURNAROUND_MINUTES
            )
        )
        .groupBy(gap["tail_number"].alias("moved_to"), gap["opens"])
        .agg(F.min(struct("sched_dep", "stray", "stretch", "legs")).alias("first"))
        .select("first.stretch", "first.legs", "moved_to")
    )


def _find_rotation_gaps(segments: DataFrame, for_strays: bool) -> DataFrame:
    """Return the gap before each segment, using the columns of the unreported leg that would fill it."""
    previous = col("previous")
    gap = struct(
        previous["sched_arr"].alias("opens"),
        col("sched_dep").alias("closes"),
        "tail_number",
    )
    return (
        with_previous_leg(segments)
        .filter((previous["dest"] != col("origin")) & (planned_ground_minutes() > 0))
        .select(
            lit(for_strays).alias("stray"),
            "reporting_airline",
            previous["dest"].alias("origin"),
            col("origin").alias("dest"),
            previous["sched_arr"].alias("sched_dep"),
            gap.alias("gap"),
        )
    )
