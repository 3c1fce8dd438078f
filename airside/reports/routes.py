"""Route-level reports on traffic, competition and punctuality. Every report takes enriched flights."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnull,
    least,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from airside.functions.calendar import epoch_minute_to_timestamp
from airside.functions.flights import is_delayed
from airside.functions.numbers import or_zero
from airside.operators.enrichment import filter_valid_dates
from airside.operators.ordered import (
    position_bucket,
    with_position,
    with_preceding_aggregates,
)
from airside.operators.quantiles import exact_quantiles, value_counts
from airside.operators.skew import deterministic_salt
from airside.reports.punctuality import DELAY_QUANTILES
from airside.schema import FLIGHT_KEY, ROUTE_KEY
from airside.sources.scratch import materialize


def find_most_delayed_routes(
    flights: DataFrame, top_n: int = 5, min_flights: int = 10
) -> DataFrame:
    """Find each airline's ``top_n`` routes by delay rate, among those with at least ``min_flights`` flights."""
    rank_window = Window.partitionBy("reporting_airline").orderBy(
        desc("delay_rate"), desc("flights"), *ROUTE_KEY
    )
    return (
        flights.dropna(subset=["reporting_airline", "arrdelayminutes"])
        .groupBy("reporting_airline", *ROUTE_KEY)
        .agg(
            count("*").alias("flights"),
            (count_if("isdelayed") / count("*")).alias("delay_rate"),
            avg("arrdelayminutes").alias("avg_arr_delay_min"),
        )
        .filter(col("flights") >= min_flights)
        .withColumn("route_rank", row_number().over(rank_window))
        .filter(col("route_rank") <= top_n)
        .select(
            "reporting_airline",
            "route_rank",
            *ROUTE_KEY,
            "flights",
            "delay_rate",
            "avg_arr_delay_min",
        )
    )


def compute_route_adjusted_delay(flights: DataFrame) -> DataFrame:
    """Compare each airline's mean delay with that of other airlines on the same routes in the same years.

    Peer totals are the route totals minus the airline's own, which avoids a self-join.
    """
    own_flights = col("own_flights")
    own_minutes = col("own_minutes")
    route_year_window = Window.partitionBy(*ROUTE_KEY, "year")
    benchmark = try_divide(
        F.sum(own_minutes).over(route_year_window) - own_minutes,
        F.sum(own_flights).over(route_year_window) - own_flights,
    )
    has_peers = col("benchmark").isNotNull()
    compared_flights = F.sum(when(has_peers, own_flights))
    return (
        filter_valid_dates(flights)
        .dropna(subset=["reporting_airline", "arrdelayminutes"])
        .groupBy(*ROUTE_KEY, "year", "reporting_airline")
        .agg(
            count("*").alias("own_flights"),
            F.sum("arrdelayminutes").alias("own_minutes"),
        )
        .withColumn("benchmark", benchmark)
        .groupBy("reporting_airline")
        .agg(
            F.sum(own_flights).alias("flights"),
            or_zero(compared_flights).alias("compared_flights"),
            (F.sum(when(has_peers, own_minutes)) / compared_flights).alias(
                "own_avg_delay"
            ),
            (F.sum(col("benchmark") * own_flights) / compared_flights).alias(
                "peer_avg_delay"
            ),
        )
    )


def compute_year_over_year_traffic(flights: DataFrame) -> DataFrame:
    """Compute each route's year-over-year traffic growth and classify it as opened, continued or closed."""
    yearly_counts = materialize(
        filter_valid_dates(flights).groupBy(*ROUTE_KEY, "year").count()
    )
    first_year = yearly_counts.agg(F.min("year")).scalar()
    last_year = yearly_counts.agg(F.max("year")).scalar()
    current = col("flights")
    previous = col("previous_flights")
    return (
        yearly_counts.selectExpr(
            *ROUTE_KEY,
            "stack(2, year, count, 0L, year + 1, 0L, count) AS (year, flights, previous_flights)",
        )
        .filter((col("year") > first_year) & (col("year") <= last_year))
        .groupBy(*ROUTE_KEY, "year")
        .agg(F.sum(current).alias("flights"), F.sum(previous).alias("previous_flights"))
        .withColumn(
            "route_state",
            when(previous == 0, "opened")
            .when(current == 0, "closed")
            .otherwise("continued"),
        )
        .withColumn("growth", try_divide(current - previous, previous))
    )


def compute_market_concentration(flights: DataFrame) -> DataFrame:
    """Compute the market leader and Herfindahl-Hirschman index (sum of squared shares) per airport pair and year."""
    flight_count = col("count")
    airport_pair = (
        least(*ROUTE_KEY).alias("airport_a"),
        greatest(*ROUTE_KEY).alias("airport_b"),
    )
    return (
        filter_valid_dates(flights)
        .dropna(subset="reporting_airline")
        .groupBy(*airport_pair, "year", "reporting_airline")
        .count()
        .groupBy("airport_a", "airport_b", "year")
        .agg(
            F.sum(flight_count).alias("flights"),
            count("*").alias("airline_count"),
            F.min(struct(-flight_count, "reporting_airline"))[
                "reporting_airline"
            ].alias("leader"),
            (F.max(flight_count) / F.sum(flight_count)).alias("leader_share"),
            (F.sum(flight_count**2) / F.sum(flight_count) ** 2).alias("concentration"),
        )
    )


def compute_schedule_padding(flights: DataFrame) -> DataFrame:
    """Compute schedule padding per airline and route, and the share of late departures that arrive on time."""
    group_keys = ("reporting_airline", *ROUTE_KEY)
    scheduled_elapsed = col("crselapsedtime")
    actual_elapsed = col("actualelapsedtime")
    is_late_departure = (
        is_delayed(col("depdelayminutes")) & col("arrdelayminutes").isNotNull()
    )
    padding_counts = value_counts(
        flights.filter((scheduled_elapsed > 0) & (actual_elapsed > 0)),
        group_keys,
        scheduled_elapsed - actual_elapsed,
        F.sum(scheduled_elapsed).alias("scheduled"),
        count_if(is_late_departure).alias("left_late"),
        count_if(is_late_departure & ~col("isdelayed")).alias("recovered"),
    )
    route_stats = exact_quantiles(
        padding_counts,
        group_keys,
        {"median_padding_min": 0.5},
        (F.sum("scheduled") / F.sum("occurrences")).alias("avg_scheduled_min"),
        or_zero(F.sum(when(col("value") < 0, col("occurrences")))).alias(
            "overrun_flights"
        ),
        F.sum("left_late").alias("late_departures"),
        try_divide(F.sum("recovered"), F.sum("left_late")).alias("recovery_rate"),
    )
    return route_stats.select(
        *group_keys,
        col("occurrences").alias("flights"),
        "avg_scheduled_min",
        "median_padding_min",
        "overrun_flights",
        "late_departures",
        "recovery_rate",
    )


def compute_rebooking_waits(timed_flights: DataFrame) -> DataFrame:
    """Compute the wait from each cancelled flight to the next operated flight on its route.

    The schedule is sorted by descending departure time, so the next departure is a running minimum and no self-join
    is needed.
    """
    # Only cancelled flights need a key. The salt spreads operated flights in a skewed minute across tasks.
    cancelled_key = when(col("is_cancelled"), struct(*FLIGHT_KEY)).alias("flight")
    schedule = timed_flights.select(
        *ROUTE_KEY,
        "sched_dep",
        cancelled_key,
        deterministic_salt(timed_flights.sparkSession, *FLIGHT_KEY).alias("salt"),
    )
    sorted_schedule = materialize(
        with_position(schedule, [*ROUTE_KEY, desc("sched_dep"), "flight", "salt"]).drop(
            "salt"
        )
    )
    operated_departure = when(isnull("flight"), col("sched_dep"))
    return (
        with_preceding_aggregates(
            sorted_schedule,
            ROUTE_KEY,
            ["position"],
            position_bucket(),
            F.min,
            next_dep=operated_departure,
        )
        .dropna(subset="flight")
        .select(
            "flight.*",
            *[
                epoch_minute_to_timestamp(col(name)).alias(name)
                for name in ("sched_dep", "next_dep")
            ],
            (col("next_dep") - col("sched_dep")).alias("wait_minutes"),
        )
    )


def estimate_delay_quantiles(
    flights: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median and tail percentiles of signed arrival delay per route, using bounded-size sketches."""
    estimates = percentile_approx(
        "arrdelay", list(DELAY_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        flights.dropna(subset="arrdelay")
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("flights"), estimates.alias("estimates"))
        .select(
            *ROUTE_KEY,
            "flights",
            *[
                col("estimates")[i].alias(name)
                for i, name in enumerate(DELAY_QUANTILES)
            ],
        )
    )
