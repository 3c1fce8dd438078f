"""Build the five summary tables used by the dashboards.

All five are computed from additive measures, so each accepts either enriched flights or their `roll_up`.
A job that builds all of them only needs to scan the flights once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    desc,
    expr,
    try_divide,
    when,
)

from airside.functions.flights import (
    NO_CAUSE,
    is_cancelled,
    primary_cause_minutes,
    route_id,
)
from airside.functions.numbers import percent, rounded
from airside.schema import (
    CAUSE_COLUMNS,
    ENRICHED_FLIGHT_SCHEMA,
    LONG,
    MONTH_KEY,
    NUMBER,
    ROUTE_KEY,
    columns,
)

_NAMED_ROUTE = ("origin", "origincityname", "dest", "destcityname")
_DELAY_TOTALS = ("flights", "delayed", "arr_sum", "arr_known", "dep_sum", "dep_known")
_ROLLUP_KEYS = (
    "reporting_airline",
    *_NAMED_ROUTE,
    *MONTH_KEY,
    "season",
    "primarydelayreason",
)

# Output schema of `roll_up`.
ROLLUP_SCHEMA = columns(
    **{name: ENRICHED_FLIGHT_SCHEMA[name].dataType for name in _ROLLUP_KEYS},
    **dict.fromkeys(
        (
            "flights",
            "delayed",
            "cancellations",
            "arr_known",
            "dep_known",
            "miles_known",
        ),
        LONG,
    ),
    **dict.fromkeys(("cause_minutes", "arr_sum", "dep_sum", "miles_sum"), NUMBER),
)


def _flight_totals() -> dict[str, Column]:
    aggs = {
        "flights": count("*"),
        "delayed": count_if("isdelayed"),
        "cancellations": count_if(is_cancelled(col("cancelled"))),
        "cause_minutes": F.sum(primary_cause_minutes(CAUSE_COLUMNS)),
    }
    for measure, column in {
        "arr": "arrdelayminutes",
        "dep": "depdelayminutes",
        "miles": "distance",
    }.items():
        aggs |= {f"{measure}_sum": F.sum(column), f"{measure}_known": count(column)}
    return aggs


def _totals_by(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    aggs = (
        {name: F.sum(name) for name in measures}
        if "flights" in df.columns
        else _flight_totals()
    )
    return df.groupBy(*keys).agg(*[aggs[name].alias(name) for name in measures])


def _mean(measure: str) -> Column:
    return rounded(try_divide(f"{measure}_sum", f"{measure}_known"))


def _mean_delays() -> list[Column]:
    return [
        _mean("arr").alias("avg_arr_delay_min"),
        _mean("dep").alias("avg_dep_delay_min"),
    ]


def _rate(count_col: str) -> Column:
    return percent(col(count_col), col("flights"))


def roll_up(flights: DataFrame) -> DataFrame:
    """Pre-aggregate by airline, route, month and primary cause. Row count depends on network size, not traffic."""
    return _totals_by(flights, _ROLLUP_KEYS, *_flight_totals())


def airline_performance(flights: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate flights, delays and cancellations by airline and any additional ``within`` columns."""
    keys = (*within, "reporting_airline")
    return _totals_by(flights, keys, *_DELAY_TOTALS, "cancellations").select(
        *keys,
        col("flights").alias("total_flights"),
        col("delayed").alias("delayed_flights"),
        col("cancellations").alias("cancelled_flights"),
        *_mean_delays(),
        _rate("delayed").alias("delay_rate_pct"),
        _rate("cancellations").alias("cancellation_rate_pct"),
    )


def route_performance(flights: DataFrame) -> DataFrame:
    """Aggregate traffic, delays and distance by directed route. A renamed city yields an extra row per route."""
    return _totals_by(
        flights, _NAMED_ROUTE, *_DELAY_TOTALS, "miles_sum", "miles_known"
    ).select(
        route_id(col("origin"), col("dest")).alias("routeid"),
        *_NAMED_ROUTE,
        col("flights").alias("total_flights"),
        col("delayed").alias("delayed_flights"),
        *_mean_delays(),
        _mean("miles").alias("avg_distance_miles"),
    )


def airport_performance(flights: DataFrame) -> DataFrame:
    """Aggregate departure and arrival metrics by airport. All metrics are null for a side with no flights.

    On both sides, a flight counts as delayed if it *arrives* late. Route totals are attributed to both endpoints and
    pivoted, which is equivalent to a full outer join of the two sides but scans the flights only once.
    """
    measures = (*_DELAY_TOTALS, "cancellations")
    endpoints = expr("stack(2, 'dep', origin, 'arr', dest) AS (side, airportcode)")
    side_totals = _totals_by(
        _totals_by(flights, ROUTE_KEY, *measures).select(endpoints, *measures),
        ("airportcode", "side"),
        *measures,
    )

    def pivot_side(side: str, value: Column) -> Column:
        return F.max(when(col("side") == side, value))

    return side_totals.groupBy("airportcode").agg(
        pivot_side("dep", col("flights")).alias("dep_total_flights"),
        pivot_side("dep", col("delayed")).alias("dep_delayed_flights"),
        pivot_side("dep", col("cancellations")).alias("dep_cancelled_flights"),
        pivot_side("dep", _mean("dep")).alias("avg_dep_delay_min"),
        pivot_side("arr", col("flights")).alias("arr_total_flights"),
        pivot_side("arr", col("delayed")).alias("arr_delayed_flights"),
        pivot_side("arr", _mean("arr")).alias("avg_arr_delay_min"),
        F.sum("flights").alias("total_flights"),
        F.sum("delayed").alias("total_delayed_flights"),
        percent(F.sum("delayed"), F.sum("flights")).alias("overall_delay_rate_pct"),
    )


def monthly_trends(flights: DataFrame) -> DataFrame:
    """Aggregate volume, delays and cancellations by month.

    Flights without a valid date share one row with a null year, month and season.
    """
    return _totals_by(
        flights, (*MONTH_KEY, "season"), *_DELAY_TOTALS, "cancellations"
    ).select(
        *MONTH_KEY,
        "season",
        col("flights").alias("total_flights"),
        col("delayed").alias("total_delayed"),
        col("cancellations").alias("total_cancelled"),
        *_mean_delays(),
        _rate("delayed").alias("delay_rate_pct"),
    )


def delay_reasons(flights: DataFrame) -> DataFrame:
    """Aggregate flights and delay minutes by primary cause and year, with each year's most frequent cause first."""
    keys = ("primarydelayreason", "year")
    return (
        _totals_by(
            flights.filter(col("primarydelayreason") != NO_CAUSE),
            keys,
            "flights",
            "cause_minutes",
        )
        .select(
            *keys,
            col("flights").alias("incident_count"),
            rounded(col("cause_minutes")).alias("total_delay_minutes"),
        )
        .orderBy(asc_nulls_first("year"), desc("incident_count"), "primarydelayreason")
    )


SUMMARIES = {
    "airline_performance": airline_performance,
    "route_performance": route_performance,
    "airport_performance": airport_performance,
    "monthly_trends": monthly_trends,
    "delay_reasons": delay_reasons,
}
