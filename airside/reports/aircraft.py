"""Aircraft utilization and delay propagation reports. All take timed flights as input."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    month,
    nvl2,
    struct,
    try_divide,
    when,
    year,
)

from airside.functions.calendar import epoch_minute_to_date
from airside.functions.flights import is_delayed
from airside.functions.numbers import or_zero
from airside.functions.text import has_text
from airside.operators.ordered import position_bucket, with_preceding_aggregates
from airside.operators.rotations import (
    aircraft_legs,
    is_turnaround,
    planned_ground_minutes,
    resolve_chains,
    with_previous_leg,
    with_previous_leg_among,
)
from airside.schema import CAUSE_COLUMNS, FLIGHT_KEY, MONTH_KEY
from airside.sources.scratch import materialize

_DIRECT_CAUSES = {
    cause: column for cause, column in CAUSE_COLUMNS.items() if cause != "LateAircraft"
}
_UNTRACED = "Untraced"
_ROOT_CAUSES = (*_DIRECT_CAUSES, _UNTRACED)


def turnarounds(timed_flights: DataFrame) -> DataFrame:
    """Compute planned and actual ground time between an aircraft's consecutive legs, keyed by the outbound leg."""
    legs = aircraft_legs(
        timed_flights, ["actual_dep", "actual_arr", "depdelay", "arrdelay"]
    )
    return (
        with_previous_leg(legs, ["origin", "actual_arr", "arrdelay"])
        .filter(is_turnaround())
        .select(
            *FLIGHT_KEY,
            "tail_number",
            col("previous.origin").alias("inbound_origin"),
            planned_ground_minutes().alias("planned_minutes"),
            (col("actual_dep") - col("previous.actual_arr")).alias("actual_minutes"),
            col("previous.arrdelay").alias("inbound_delay"),
            col("depdelay").alias("outbound_delay"),
        )
    )


def propagation_chains(timed_flights: DataFrame) -> DataFrame:
    """Find chains of consecutive delayed legs linked by late-aircraft delay, keyed by the first leg."""
    legs = aircraft_legs(
        timed_flights, ["arrdelayminutes", "lateaircraftdelay", "primarydelayreason"]
    )
    inherits_delay = (
        is_turnaround()
        & is_delayed(col("previous.arrdelayminutes"))
        & (or_zero("lateaircraftdelay") > 0)
    )
    delayed_legs = with_previous_leg_among(
        legs, is_delayed(col("arrdelayminutes")), ["arrdelayminutes"]
    )
    delayed_legs = materialize(
        delayed_legs.withColumn("starts_chain", ~inherits_delay).drop("previous")
    )

    starts_chain = col("starts_chain")
    start_position = when(starts_chain, col("position"))
    root_leg = struct(
        *FLIGHT_KEY, "tail_number", col("primarydelayreason").alias("root_reason")
    )
    return (
        with_preceding_aggregates(
            delayed_legs,
            ["tail_number"],
            ["position"],
            position_bucket(),
            F.max,
            last_start=start_position,
        )
        .groupBy(coalesce(start_position, "last_start").alias("chain"))
        .agg(
            F.max(when(starts_chain, root_leg)).alias("root"),
            count("*").alias("legs"),
            max_by("dest", "position").alias("last_dest"),
            F.sum("arrdelayminutes").alias("total_delay_minutes"),
            F.sum(when(~starts_chain, col("lateaircraftdelay"))).alias(
                "knock_on_minutes"
            ),
        )
        .filter(col("legs") > 1)
        .select(
            "root.*", "legs", "last_dest", "total_delay_minutes", "knock_on_minutes"
        )
    )


def utilization(timed_flights: DataFrame) -> DataFrame:
    """Compute block time per aircraft and UTC month, counting overlapping intervals once in ``busy_minutes``.

    Legs are pre-aggregated by departure minute, so a window partition has at most one row per minute of the month.
    """
    start = col("actual_dep")
    end = col("actual_arr")
    previous_max_end = col("free_from")
    day = epoch_minute_to_date(start)
    departures = (
        timed_flights.filter(has_text(col("tail_number")) & (end > start))
        .groupBy("tail_number", "actual_dep")
        .agg(
            count("*").alias("legs"),
            F.sum(end - start).alias("minutes"),
            F.max(end).alias("actual_arr"),
        )
        .withColumns({"year": year(day), "month": month(day)})
    )
    departure_window = Window.partitionBy("tail_number", *MONTH_KEY).orderBy(start)
    return (
        departures.withColumns(
            {
                "free_from": F.max(end).over(
                    departure_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "opens_day": ~day.eqNullSafe(lag(day).over(departure_window)),
            }
        )
        .groupBy("tail_number", *MONTH_KEY)
        .agg(
            F.sum("legs").alias("legs"),
            count_if("opens_day").alias("active_days"),
            F.sum("minutes").alias("block_minutes"),
            F.sum(
                greatest(end, previous_max_end) - greatest(start, previous_max_end)
            ).alias("busy_minutes"),
            F.max(greatest(start - previous_max_end, lit(0))).alias(
                "longest_idle_minutes"
            ),
        )
    )


def root_causes(timed_flights: DataFrame) -> DataFrame:
    """Attribute each airline's delay minutes to root causes, tracing late-aircraft delay back through rotations.

    A leg's late-aircraft minutes are allocated in proportion to the previous leg's delay minutes, including
    inherited ones. If there is no previous leg, or it has no delay minutes, they are reported as Untraced.
    """
    cause_minutes = {
        column: greatest(column, lit(0.0)) for column in CAUSE_COLUMNS.values()
    }
    legs = aircraft_legs(timed_flights.withColumns(cause_minutes), list(cause_minutes))

    late_aircraft_delay = col("lateaircraftdelay")
    previous_leg = col("previous")
    # Fraction of the previous leg's delay minutes inherited by this leg. Null if the delay cannot be traced further.
    weight = when(
        is_turnaround(),
        try_divide(
            late_aircraft_delay,
            reduce(add, [previous_leg[column] for column in cause_minutes]),
        ),
    )
    delayed_legs = with_previous_leg_among(
        legs, greatest(*cause_minutes) > 0, list(cause_minutes)
    )
    initial_allocations = delayed_legs.filter(late_aircraft_delay > 0).withColumn(
        "weight", weight
    )
    initial_allocations = initial_allocations.select(
        "reporting_airline",
        "position",
        "weight",
        when(
            col("weight") * previous_leg["lateaircraftdelay"] > 0,
            previous_leg["position"],
        ).alias("parent"),
        *[
            or_zero(col("weight") * previous_leg[column]).alias(cause)
            for cause, column in _DIRECT_CAUSES.items()
        ],
        nvl2("weight", lit(0.0), late_aircraft_delay).alias(_UNTRACED),
    )

    def sum_by_airline_and_cause(df: DataFrame, value_column: str) -> DataFrame:
        totals = df.groupBy("reporting_airline").agg(
            *[F.sum(cause).alias(cause) for cause in _ROOT_CAUSES]
        )
        return totals.unpivot(
            "reporting_airline", list(_ROOT_CAUSES), "root_cause", value_column
        )

    direct_columns = {cause: col(column) for cause, column in _DIRECT_CAUSES.items()}
    direct_delays = legs.withColumns(direct_columns | {_UNTRACED: lit(0.0)})
    inherited_delays = sum_by_airline_and_cause(
        resolve_chains(initial_allocations, _ROOT_CAUSES), "inherited_minutes"
    )
    return (
        sum_by_airline_and_cause(direct_delays, "direct_minutes")
        .unionByName(inherited_delays, allowMissingColumns=True)
        .groupBy("reporting_airline", "root_cause")
        .agg(
            *[
                or_zero(F.sum(name)).alias(name)
                for name in ("direct_minutes", "inherited_minutes")
            ]
        )
    )
