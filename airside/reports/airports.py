"""Reports on airport operations over time.

Flights are pre-aggregated by day or minute, or repartitioned by airline and day. This bounds the size of every
window partition and avoids the skew of processing a hub's entire flight history in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    month,
    nullif,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)
from pyspark.sql.types import BinaryType

from airside.functions.calendar import (
    MINUTES_PER_DAY,
    epoch_minute_to_date,
    epoch_minute_to_timestamp,
    minute_of_day,
)
from airside.functions.flights import is_cancelled, is_disrupted
from airside.functions.numbers import or_zero
from airside.functions.text import has_text
from airside.operators.enrichment import filter_valid_dates
from airside.schema import INT, LONG, MONTH_KEY, TEXT, columns
from airside.session import get_shuffle_partitions
from airside.sources.tables import Table

# Inclusive bounds on the minutes between a scheduled arrival and a connecting departure.
MIN_CONNECTION_MINUTES = 45
MAX_CONNECTION_MINUTES = 180

# Minimum time a passenger needs to transfer between gates.
TRANSFER_MINUTES = 30

# Log2 of the number of HyperLogLog registers: at most 8 kB per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14


def rolling_delay_rate(flights: DataFrame) -> DataFrame:
    """Compute each airport's daily departure and delay counts, with trailing 28-day totals and delay rate."""
    daily_counts = (
        filter_valid_dates(flights)
        .groupBy("origin", col("flightdateparsed").alias("flight_date"))
        .agg(
            count("*").alias("flights"), count_if("isdelayed").alias("delayed_flights")
        )
    )
    window_28d = (
        Window.partitionBy("origin")
        .orderBy(unix_date("flight_date"))
        .rangeBetween(-27, 0)
    )
    return daily_counts.withColumns(
        {
            "flights_28d": F.sum("flights").over(window_28d),
            "delayed_28d": F.sum("delayed_flights").over(window_28d),
        }
    ).withColumn("delay_rate_28d", col("delayed_28d") / col("flights_28d"))


def disruption_spells(flights: DataFrame, min_flights: int = 3) -> DataFrame:
    """Find runs of consecutive days on which at least half of an airport's departures were disrupted."""
    aggregates = {
        "flights": count("*"),
        "disrupted_flights": count_if(
            is_disrupted(col("cancelled"), col("arrdelayminutes"))
        ),
        "cancelled_flights": count_if(is_cancelled(col("cancelled"))),
        "weather_minutes": F.sum(or_zero("weatherdelay")),
    }
    disrupted_days = (
        filter_valid_dates(flights)
        .groupBy("origin", col("flightdateparsed").alias("day"))
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .filter(
            (col("flights") >= min_flights)
            & (col("disrupted_flights") * 2 >= col("flights"))
        )
    )
    # Gaps and islands: the day minus the row number is constant within a run of consecutive days.
    island_id = unix_date("day") - row_number().over(
        Window.partitionBy("origin").orderBy("day")
    )
    return (
        disrupted_days.withColumn("spell", island_id)
        .groupBy("origin", "spell")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            count("*").alias("bad_days"),
            *[F.sum(name).alias(name) for name in aggregates],
        )
        .drop("spell")
    )


def congestion_delays(flights: DataFrame) -> DataFrame:
    """Compute each airport's mean departure delay by the number of departures scheduled in the same clock hour.

    ``2400`` belongs to the first hour of the next day.
    """
    epoch_hour = unix_date("flightdateparsed") * 24 + floor(
        minute_of_day(col("crsdeptime")) / 60
    )
    hourly_totals = (
        filter_valid_dates(flights)
        .filter(epoch_hour.isNotNull())
        .groupBy("origin", epoch_hour)
        .agg(
            count("*").alias("departures_in_hour"),
            F.sum("depdelayminutes").alias("minutes"),
            count("depdelayminutes").alias("known"),
        )
    )
    return hourly_totals.groupBy("origin", "departures_in_hour").agg(
        count("*").alias("hours"),
        try_divide(F.sum("minutes"), F.sum("known")).alias("avg_dep_delay_min"),
    )


def peak_movements(timed_flights: DataFrame, span_minutes: int = 60) -> DataFrame:
    """Count scheduled movements per airport and UTC year, and find the busiest span (up to a day) starting in it."""
    minute = col("minute")
    minute_counts = (
        timed_flights.selectExpr(
            "stack(2, origin, sched_dep, dest, sched_arr) AS (airport_code, minute)"
        )
        .dropna()
        .groupBy("airport_code", "minute")
        .count()
    )
    lookahead_window = (
        Window.partitionBy("airport_code", "day")
        .orderBy("minute")
        .rangeBetween(0, span_minutes - 1)
    )
    return (
        minute_counts.withColumn("day", _explode_window_days(minute, span_minutes - 1))
        .withColumn("load", F.sum("count").over(lookahead_window))
        .filter(col("day") == _epoch_day(minute))
        .groupBy("airport_code", year(epoch_minute_to_date(minute)).alias("year"))
        .agg(
            F.sum("count").alias("movements"),
            F.max("load").alias("peak_movements"),
            epoch_minute_to_timestamp(max_by(minute, struct("load", -minute))).alias(
                "peak_start"
            ),
        )
    )


def missed_connections(timed_flights: DataFrame) -> DataFrame:
    """Count scheduled connections, and those missed due to late arrivals, per airport, airline and month.

    To avoid a self-join, an arrival's connections are computed as the difference between the running departure
    counts at the two ends of its connection window. Flights back to the arrival's origin are counted the same way,
    in a separate window partition, and subtracted. Both counts share a single shuffle, keyed by airport, airline
    and day.
    """
    flights = timed_flights.dropna(subset="reporting_airline")
    sched_arr = col("sched_arr")
    window_minutes = MAX_CONNECTION_MINUTES - MIN_CONNECTION_MINUTES + 1
    exclusive_start = sched_arr + MIN_CONNECTION_MINUTES - 1
    # Minutes of the connection window missed by arriving late. If actual_arr is null, `least` returns the full window.
    missed_minutes = greatest(
        lit(0),
        least(
            lit(window_minutes),
            col("actual_arr") + TRANSFER_MINUTES - 1 - exclusive_start,
        ),
    )

    def build_movement(
        airport_column: str,
        other_airport_column: str,
        day: Column,
        minute: Column,
        lost_minutes: Column,
    ) -> Column:
        time_fields = {
            "day": day,
            "minute": minute - day * MINUTES_PER_DAY,
            "lost": lost_minutes,
        }
        airport_fields = col(airport_column).alias("airport_code"), col(
            other_airport_column
        ).alias("other")
        return struct(
            *airport_fields, *[value.alias(name) for name, value in time_fields.items()]
        )

    sched_dep = col("sched_dep")
    previous_day = nullif(
        _epoch_day(sched_dep - MAX_CONNECTION_MINUTES), _epoch_day(sched_dep)
    )
    movements = array(
        build_movement("origin", "dest", _epoch_day(sched_dep), sched_dep, lit(None)),
        build_movement("origin", "dest", previous_day, sched_dep, lit(None)),
        build_movement(
            "dest", "origin", _epoch_day(sched_arr), exclusive_start, missed_minutes
        ),
    )
    partition_keys = ("airport_code", "reporting_airline", "day")
    is_late = col("lost") > 0
    # A late arrival gets a second row to read the running count at the last minute it misses.
    timeline_df = (
        flights.select("reporting_airline", inline(movements))
        .dropna(subset="day")
        .repartition(
            get_shuffle_partitions(timed_flights.sparkSession), *partition_keys
        )
        .withColumn(
            "later",
            explode(when(is_late, array(lit(0), "lost")).otherwise(array(lit(0)))),
        )
        .withColumn("minute", col("minute") + col("later"))
    )

    def count_departures(minutes_ahead: int, *extra_keys: str) -> Column:
        window = Window.partitionBy(*partition_keys, *extra_keys).orderBy("minute")
        cumulative_window = window.rangeBetween(
            Window.unboundedPreceding, minutes_ahead
        )
        return count("*").over(cumulative_window) - count("lost").over(
            cumulative_window
        )

    onward_counts = {
        name: count_departures(offset) - count_departures(offset, "other")
        for name, offset in (("by_now", 0), ("by_close", window_minutes))
    }
    is_window_start = isnotnull("lost") & (col("later") == 0)
    running_count = col("by_now")
    date = epoch_minute_to_date(col("day") * MINUTES_PER_DAY)
    return (
        timeline_df.withColumns(onward_counts)
        .groupBy(
            "airport_code",
            "reporting_airline",
            year(date).alias("year"),
            month(date).alias("month"),
        )
        .agg(
            F.sum(when(is_window_start, col("by_close") - running_count)).alias(
                "connections"
            ),
            F.sum(
                when(is_late & is_window_start, -running_count)
                .when(is_late, running_count)
                .otherwise(0)
            ).alias("missed"),
        )
        .filter(col("connections") > 0)
        .withColumn("missed_rate", col("missed") / col("connections"))
    )


def write_aircraft_sketches(flights: DataFrame, folder: str) -> Table:
    """Write departure counts and HyperLogLog sketches of aircraft per airport and month, skipping unknown aircraft."""
    table = Table(
        folder,
        columns(origin=TEXT, year=INT, month=INT, flights=LONG, aircraft=BinaryType()),
    )
    table.overwrite(
        filter_valid_dates(flights)
        .filter(has_text(col("tail_number")))
        .groupBy("origin", *MONTH_KEY)
        .agg(
            count("*").alias("flights"),
            hll_sketch_agg("tail_number", _SKETCH_BITS).alias("aircraft"),
        )
    )
    return table


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate each airport's distinct aircraft by month, by year and overall, using only the monthly sketches."""
    grouping_sets = [["origin", *MONTH_KEY], ["origin", "year"], ["origin"]]
    return sketches.groupingSets(grouping_sets, "origin", *MONTH_KEY).agg(
        F.sum("flights").alias("flights"),
        hll_sketch_estimate(hll_union_agg("aircraft")).alias("approx_aircraft"),
    )


def _epoch_day(minute: Column) -> Column:
    return floor(minute / MINUTES_PER_DAY)


def _explode_window_days(minute: Column, minutes_ahead: int) -> Column:
    """Emit one row for each day on which a lookahead window of ``minutes_ahead`` containing ``minute`` can start."""
    return explode(sequence(_epoch_day(minute - minutes_ahead), _epoch_day(minute)))
