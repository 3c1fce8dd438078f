"""Convert local flight times to UTC so they can be compared across airports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, unix_date, when

from airside.functions.calendar import (
    MINUTES_PER_DAY,
    epoch_minute_to_timestamp,
    minute_of_day,
)
from airside.functions.flights import is_cancelled
from airside.schema import FLIGHT_KEY

# Columns that `with_utc_minutes` requires in addition to the flight key.
TIMELINE_INPUTS = ("depdelay", "arrdelay", "crselapsedtime", "cancelled")

# Durations and delays whose absolute value exceeds this are treated as reporting errors.
MAX_CREDIBLE_MINUTES = 10_000

_MOMENTS = ("sched_dep", "sched_arr", "actual_dep", "actual_arr")


def _whole_minutes(column: str, lowest: int = -MAX_CREDIBLE_MINUTES) -> Column:
    minutes = floor(column)
    return when(minutes.between(lowest, MAX_CREDIBLE_MINUTES), minutes)


def with_utc_minutes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``is_cancelled`` and the scheduled and actual departure and arrival times, in minutes since the Unix epoch.

    Flights missing a date, a parseable departure time or the origin's UTC offset are dropped. Arrivals are
    derived from durations, because local arrival times don't indicate which day a flight landed.
    """
    offsets = airports.select(col("airport_code").alias("origin"), "utc_offset_minutes")
    local_midnight = unix_date("flightdateparsed").cast("long") * MINUTES_PER_DAY - col(
        "utc_offset_minutes"
    )
    not_cancelled = ~col("is_cancelled")
    return (
        flights.join(offsets, "origin")
        .withColumn("is_cancelled", is_cancelled(col("cancelled")))
        .withColumn("sched_dep", local_midnight + minute_of_day(col("crsdeptime")))
        .filter(col("sched_dep").isNotNull())
        .withColumn(
            "sched_arr", col("sched_dep") + _whole_minutes("crselapsedtime", lowest=1)
        )
        .withColumn(
            "actual_dep",
            when(not_cancelled, col("sched_dep") + _whole_minutes("depdelay")),
        )
        .withColumn(
            "actual_arr",
            when(not_cancelled, col("sched_arr") + _whole_minutes("arrdelay")),
        )
        .drop("utc_offset_minutes")
    )


def flight_timeline(timed_flights: DataFrame) -> DataFrame:
    """Return each flight's scheduled and actual departure and arrival times as timestamps."""
    timestamps = [epoch_minute_to_timestamp(col(name)).alias(name) for name in _MOMENTS]
    return timed_flights.select(*FLIGHT_KEY, "tail_number", "is_cancelled", *timestamps)
