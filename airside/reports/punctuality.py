"""Reports on the timing, severity and causes of airline delays. Every report takes enriched flights."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping_id,
    inline,
    lit,
    rank,
    row_number,
    struct,
    try_divide,
    when,
)

from airside.functions.calendar import hour_of_day, month_index
from airside.functions.flights import is_cancelled, is_disrupted
from airside.functions.numbers import or_zero
from airside.operators.enrichment import filter_valid_dates
from airside.operators.quantiles import exact_quantiles, value_counts
from airside.schema import CAUSE_COLUMNS, MONTH_KEY, ROUTE_KEY

# Quantiles used to summarize delay distributions: the median and two tail percentiles.
DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_CATEGORY_COLUMNS = {
    "OnTime": "on_time_flights",
    "Minor": "minor_flights",
    "Major": "major_flights",
    "Severe": "severe_flights",
    "Cancelled": "cancelled_flights",
    "Unknown": "unknown_flights",
}


def compute_delay_category_distribution(flights: DataFrame) -> DataFrame:
    """Count flights in each of the six delay categories per airline and year."""
    category = col("delaycategory")
    counts = [
        count_if(category == label).alias(name)
        for label, name in _CATEGORY_COLUMNS.items()
    ]
    return flights.groupBy("reporting_airline", "year").agg(
        count("*").alias("flights"), *counts
    )


def aggregate_delays_by_departure_hour(flights: DataFrame) -> DataFrame:
    """Aggregate delays by origin airport, day of week and scheduled local departure hour."""
    return flights.groupBy(
        "origin", "dayofweek", hour_of_day(col("crsdeptime")).alias("dep_hour")
    ).agg(
        count("*").alias("flights"),
        count_if("isdelayed").alias("delayed_flights"),
        (count_if("isdelayed") / count("*")).alias("delay_rate"),
        avg("depdelayminutes").alias("avg_dep_delay_min"),
    )


def build_season_weekend_cube(flights: DataFrame) -> DataFrame:
    """Build a cube of delay metrics over airline, season and weekend flag.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up dimensions: airline (4), season (2) and weekend (1).
    Flights are pre-aggregated by route, so the cube's eightfold row expansion applies only to route totals.
    """
    dimensions = ("reporting_airline", "season", "isweekend")
    route_totals = flights.groupBy(*dimensions, *ROUTE_KEY).agg(
        count("*").alias("flights"),
        count_if("isdelayed").alias("delayed"),
        count_if(is_cancelled(col("cancelled"))).alias("cancellations"),
        F.sum("arrdelayminutes").alias("minutes"),
        count("arrdelayminutes").alias("known"),
    )
    cube = route_totals.cube(*dimensions).agg(
        F.sum("flights").alias("flights"),
        F.sum("delayed").alias("delayed_flights"),
        F.sum("cancellations").alias("cancelled_flights"),
        count_distinct(*ROUTE_KEY).alias("routes"),
        try_divide(F.sum("minutes"), F.sum("known")).alias("avg_arr_delay_min"),
        grouping_id().cast("int").alias("rolled_up"),
    )
    return cube.select("rolled_up", *cube.columns[:-1])


def summarize_cancellation_causes(flights: DataFrame) -> DataFrame:
    """Count each airline's monthly cancellations by code, with their share of its cancellations and its flights."""
    group_keys = ("reporting_airline", *MONTH_KEY)
    flight_count = col("count")
    airline_month_window = Window.partitionBy(*group_keys)
    return (
        flights.groupBy(
            *group_keys,
            "cancellationcode",
            is_cancelled(col("cancelled")).alias("is_cancelled"),
        )
        .count()
        .withColumn("flights", F.sum(flight_count).over(airline_month_window))
        .filter("is_cancelled")
        .select(
            *group_keys,
            "cancellationcode",
            flight_count.alias("cancelled_flights"),
            (flight_count / F.sum(flight_count).over(airline_month_window)).alias(
                "share_of_cancellations"
            ),
            (flight_count / col("flights")).alias("share_of_flights"),
        )
    )


def compute_delay_cause_shares(flights: DataFrame) -> DataFrame:
    """Break down delay minutes across all five causes per destination airport and season."""
    positive_delays = {
        cause: when(col(column) > 0, col(column))
        for cause, column in CAUSE_COLUMNS.items()
    }
    minutes_by_cause = {
        cause: or_zero(F.sum(delay)) for cause, delay in positive_delays.items()
    }
    cause_structs = [
        struct(
            lit(cause).alias("cause"),
            count(delay).alias("affected_flights"),
            minutes_by_cause[cause].alias("delay_minutes"),
        )
        for cause, delay in positive_delays.items()
    ]
    return (
        flights.filter(greatest(*CAUSE_COLUMNS.values()) > 0)
        .groupBy("dest", "season")
        .agg(
            array(*cause_structs).alias("causes"),
            reduce(add, minutes_by_cause.values()).alias("all_minutes"),
        )
        .select("dest", "season", inline("causes"), "all_minutes")
        .withColumn("minutes_share", col("delay_minutes") / col("all_minutes"))
        .drop("all_minutes")
    )


def rank_airlines_by_month(flights: DataFrame) -> DataFrame:
    """Rank airlines by monthly on-time rate and compute the month-over-month rank gain."""
    on_time_rates = (
        filter_valid_dates(flights)
        .dropna(subset="reporting_airline")
        .groupBy(*MONTH_KEY, "reporting_airline")
        .agg(
            count("*").alias("flights"),
            (count_if(col("delaycategory") == "OnTime") / count("*")).alias(
                "on_time_rate"
            ),
        )
    )
    rank_window = Window.partitionBy(*MONTH_KEY).orderBy(desc("on_time_rate"))
    airline_window = Window.partitionBy("reporting_airline").orderBy(
        month_index(col("year"), col("month"))
    )
    return (
        on_time_rates.withColumn("month_rank", rank().over(rank_window))
        .withColumn(
            "previous_rank",
            F.max("month_rank").over(airline_window.rangeBetween(-1, -1)),
        )
        .withColumn("rank_gain", col("previous_rank") - col("month_rank"))
    )


def find_chronically_delayed_flights(
    flights: DataFrame, min_flights: int = 5
) -> DataFrame:
    """Find months with a disruption rate above 50% per flight number and route, and count consecutive months."""
    service_keys = ["reporting_airline", "flight_number_reporting_airline", *ROUTE_KEY]
    disrupted = is_disrupted(col("cancelled"), col("arrdelayminutes"))
    chronic_months = (
        filter_valid_dates(flights)
        .dropna(subset=service_keys)
        .groupBy(*service_keys, *MONTH_KEY)
        .agg(
            count("*").alias("flights"), count_if(disrupted).alias("disrupted_flights")
        )
        .filter(
            (col("flights") >= min_flights)
            & (col("disrupted_flights") * 2 > col("flights"))
        )
    )
    month = month_index(col("year"), col("month"))
    # Gaps and islands: the month index minus the row number is constant across consecutive months.
    streak_id = month - row_number().over(
        Window.partitionBy(*service_keys).orderBy(month)
    )
    streak_length = row_number().over(
        Window.partitionBy(*service_keys, "streak").orderBy(month)
    )
    return (
        chronic_months.withColumn("streak", streak_id)
        .withColumn("months_in_a_row", streak_length)
        .drop("streak")
    )


def compute_arrival_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum of the signed arrival delay per airline and year."""
    group_keys = ("reporting_airline", "year")
    delay_counts = value_counts(flights, group_keys, col("arrdelay"))
    percentiles = exact_quantiles(
        delay_counts, group_keys, DELAY_QUANTILES, F.max("value").alias("max_delay")
    )
    return percentiles.withColumnRenamed("occurrences", "flights")
