"""Combine batch history with live events into one time series, using events for days not yet loaded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from airside.functions.calendar import utc_date
from airside.functions.flights import is_cancelled, is_delayed
from airside.operators.enrichment import filter_valid_dates
from airside.schema import EVENT_FLIGHT_KEY, TOPIC_POSITION_COLUMNS

_COUNTS = ("flights", "delayed_flights", "cancelled_flights")


def daily_performance(
    flights: DataFrame, airlines: DataFrame, events: DataFrame
) -> DataFrame:
    """Aggregate flights, delays and cancellations per airline and day, recording the data source in ``basis``.

    The source is ``history`` if the airline has any loaded flight that day. Otherwise it is ``live``, which uses each
    flight's latest event of the day. Airlines are identified by name, falling back to their code.
    """
    grouped_flights = filter_valid_dates(flights).groupBy(
        col("reporting_airline").alias("airline_code"), "flightdateparsed"
    )
    history_df = (
        grouped_flights.agg(
            *_performance_aggregates(
                col("arrdelayminutes"), is_cancelled(col("cancelled"))
            )
        )
        .join(airlines, "airline_code", "left")
        .withColumns(
            {
                "airline": coalesce("airline_name", "airline_code"),
                "basis": lit("history"),
            }
        )
        .withColumnRenamed("flightdateparsed", "flight_date")
    )

    cancelled = col("last.status").eqNullSafe("CANCELLED")
    live_df = (
        events.dropna(subset=["flight_id", "event_time"])
        .groupBy(*EVENT_FLIGHT_KEY, utc_date(col("event_time")).alias("flight_date"))
        .agg(
            F.max(
                struct(
                    "event_time",
                    "broker_time",
                    *TOPIC_POSITION_COLUMNS,
                    "status",
                    "delay_minutes"
                )
            ).alias("last")
        )
        .groupBy("airline", "flight_date", lit("live").alias("basis"))
        .agg(
            *_performance_aggregates(
                when(~cancelled, col("last.delay_minutes")), cancelled
            )
        )
    )

    is_history = col("basis") == "history"
    mean_delay = try_divide(F.sum("delay_sum"), F.sum("delays_known")).alias(
        "avg_delay_minutes"
    )
    return (
        history_df.select(live_df.columns)
        .union(live_df)
        .groupBy("airline", "flight_date", "basis")
        .agg(*[F.sum(name).alias(name) for name in _COUNTS], mean_delay)
        .withColumn(
            "is_loaded",
            bool_or(is_history).over(Window.partitionBy("airline", "flight_date")),
        )
        .filter(is_history | ~col("is_loaded"))
        .drop("is_loaded")
    )


def _performance_aggregates(delay: Column, cancelled: Column) -> list[Column]:
    return [
        count("*").alias("flights"),
        count_if(is_delayed(delay)).alias("delayed_flights"),
        count_if(cancelled).alias("cancelled_flights"),
        F.sum(delay).alias("delay_sum"),
        count(delay).alias("delays_known"),
    ]
