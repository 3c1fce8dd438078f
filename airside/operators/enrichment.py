"""Derive the calendar, delay, route and cause columns that summaries and reports group by."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofweek, month, year

from airside.functions.calendar import flight_date, is_weekend, season
from airside.functions.flights import (
    delay_category,
    is_delayed,
    primary_cause,
    route_id,
)
from airside.schema import CAUSE_COLUMNS


def with_calendar(flights: DataFrame) -> DataFrame:
    """Add the parsed date and its calendar columns. Flights with an unparseable date are kept, with nulls."""
    date = col("flightdateparsed")
    return flights.withColumn(
        "flightdateparsed", flight_date(col("flightdate"))
    ).withColumns(
        {
            "year": year(date),
            "month": month(date),
            "dayofweek": dayofweek(date),
            "isweekend": is_weekend(date),
            "season": season(month(date)),
        }
    )


def enrich(flights: DataFrame) -> DataFrame:
    """Add each derived column whose inputs are present in the cleaned flights (all ten for the full schema)."""
    input_cols = set(flights.columns)
    delay_minutes = col("arrdelayminutes")
    derived_cols = {}
    if "arrdelayminutes" in input_cols:
        derived_cols["isdelayed"] = is_delayed(delay_minutes)
    if {"arrdelayminutes", "cancelled"} <= input_cols:
        derived_cols["delaycategory"] = delay_category(col("cancelled"), delay_minutes)
    derived_cols["routeid"] = route_id(col("origin"), col("dest"))
    if input_cols.issuperset(CAUSE_COLUMNS.values()):
        derived_cols["primarydelayreason"] = primary_cause(CAUSE_COLUMNS)
    return with_calendar(flights).withColumns(derived_cols)


def filter_valid_dates(flights: DataFrame) -> DataFrame:
    """Keep only the enriched flights whose date was parsed successfully."""
    return flights.filter(col("flightdateparsed").isNotNull())
