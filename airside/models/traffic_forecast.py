"""Forecast daily departures per airport for the coming weeks."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from airside.functions.numbers import or_zero
from airside.operators.enrichment import filter_valid_dates
from airside.sources.scratch import materialize

_DAYS_PER_WEEK = 7

# Both lookback windows are whole weeks, so weekly seasonality cancels out of the averages.
_RECENT_DAYS, _USUAL_DAYS = 7, 364

# Daily decay factor for the gap between the recent level and the baseline level.
_DAMPING = 0.94

# Prior strength: at about this many flights, an airport's own weekly seasonality has the same weight as the network's.
_PRIOR_FLIGHTS = 2000


def daily_departures(flights: DataFrame) -> DataFrame:
    """Count ``flights`` per origin and ``flight_date``. Dates without flights are omitted."""
    grouped = filter_valid_dates(flights).groupBy(
        "origin", col("flightdateparsed").alias("flight_date")
    )
    return materialize(grouped.agg(count("*").alias("flights")))


def forecast(
    daily_counts: DataFrame, cutoff_date: date, horizon_days: int
) -> DataFrame:
    """Compute ``forecast_flights`` per origin for the ``horizon_days`` after ``cutoff_date``.

    Only counts up to the cutoff are used. The level starts at the last week's average and decays towards the last
    year's. It is scaled by the airport's weekly seasonality, which is shrunk towards the network's for small airports.
    """
    flights = col("flights")
    age_days = datediff(lit(cutoff_date), "flight_date")
    history = daily_counts.filter(age_days >= 0)

    def sum_flights_if(condition: Column) -> Column:
        return or_zero(F.sum(when(condition, flights)))

    def daily_average(lookback_days: int) -> Column:
        history_days = greatest(F.max(age_days) + 1, lit(_DAYS_PER_WEEK))
        return sum_flights_if(age_days < lookback_days) / least(
            history_days, lit(lookback_days)
        )

    weekday_totals = [
        sum_flights_if(F.weekday("flight_date") == weekday)
        for weekday in range(_DAYS_PER_WEEK)
    ]
    network_shares = history.agg(
        array(*[total / F.sum(flights) for total in weekday_totals])
    ).scalar()
    airport_stats = history.groupBy("origin").agg(
        daily_average(_RECENT_DAYS).alias("recent"),
        daily_average(_USUAL_DAYS).alias("usual"),
        array(*weekday_totals).alias("by_weekday"),
        F.sum(flights).alias("flights"),
    )
    days_ahead = col("ahead")
    baseline = col("usual")
    day = date_add(lit(cutoff_date), days_ahead)
    smoothed_count = (
        col("by_weekday")[F.weekday(day)]
        + _PRIOR_FLIGHTS * network_shares[F.weekday(day)]
    )
    weekday_share = smoothed_count / (flights + _PRIOR_FLIGHTS)
    predicted = (
        (baseline + (col("recent") - baseline) * F.pow(_DAMPING, days_ahead))
        * weekday_share
        * _DAYS_PER_WEEK
    )
    horizon = airport_stats.withColumn(
        "ahead", explode(sequence(lit(1), lit(horizon_days)))
    )
    return horizon.select(
        "origin", day.alias("flight_date"), predicted.alias("forecast_flights")
    )


def backtest(flights: DataFrame, holdout_days: int = 28) -> DataFrame:
    """Hold out the last ``holdout_days`` of history and return their forecast and actual counts."""
    daily_counts = daily_departures(flights)
    latest_date = daily_counts.agg(F.max("flight_date")).first()[0] or date.today()
    return (
        forecast(daily_counts, latest_date - timedelta(holdout_days), holdout_days)
        .join(daily_counts, ["origin", "flight_date"], "left")
        .select(
            "origin",
            "flight_date",
            or_zero("flights").alias("actual_flights"),
            "forecast_flights",
        )
    )
