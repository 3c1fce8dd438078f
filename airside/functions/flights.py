"""Column expressions for flight delays and cancellations, including delay severity and primary cause."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    asin,
    coalesce,
    concat_ws,
    cos,
    element_at,
    greatest,
    lit,
    nvl2,
    radians,
    sin,
    sqrt,
    when,
)

from airside.functions.numbers import clamp, or_zero

# Minimum delay in minutes for a flight to count as delayed.
DELAY_THRESHOLD = 15

# Exclusive upper bound of each category, in minutes of arrival delay. Longer delays are Severe.
CATEGORY_LIMITS = {"OnTime": DELAY_THRESHOLD, "Minor": 60, "Major": 180}

# Primary cause label for flights with no delay minutes attributed to any cause.
NO_CAUSE = "None"

_EARTH_RADIUS_MILES = 3958.8


def is_delayed(minutes: Column) -> Column:
    """Return whether the delay is at least `DELAY_THRESHOLD`. A null delay returns false."""
    return coalesce(minutes >= DELAY_THRESHOLD, lit(False))


def is_cancelled(flag: Column) -> Column:
    """Return whether the cancellation flag is exactly 1. A null flag returns false."""
    return flag.eqNullSafe(1.0)


def is_disrupted(cancelled: Column, minutes: Column) -> Column:
    """Return whether a flight was cancelled, delayed or both."""
    return is_cancelled(cancelled) | is_delayed(minutes)


def delay_category(cancelled: Column, minutes: Column) -> Column:
    """Return Cancelled for cancelled flights, Unknown if the arrival delay is null, or else the delay bucket."""
    buckets = [when(minutes < limit, name) for name, limit in CATEGORY_LIMITS.items()]
    fallback = nvl2(minutes, lit("Severe"), lit("Unknown"))
    return coalesce(when(is_cancelled(cancelled), "Cancelled"), *buckets, fallback)


def route_id(origin: Column, dest: Column) -> Column:
    """Build the ID of a directed route, such as ``AAA-BBB``."""
    return concat_ws("-", origin, dest)


def great_circle_miles(start: Column, end: Column) -> Column:
    """Compute the haversine distance in miles between two structs of ``latitude`` and ``longitude`` in degrees."""
    hav_lat, hav_lon = [
        sin(radians(end[axis] - start[axis]) / 2) ** 2
        for axis in ("latitude", "longitude")
    ]
    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    return (
        2
        * _EARTH_RADIUS_MILES
        * asin(sqrt(clamp(hav_lat + cos_lat_product * hav_lon, 0, 1)))
    )


def primary_cause_minutes(causes: Mapping[str, Column | str]) -> Column:
    """Return the maximum delay minutes across all causes, treating nulls as 0."""
    return greatest(*map(or_zero, causes.values()))


def primary_cause(causes: Mapping[str, Column | str]) -> Column:
    """Return the cause with the most delay minutes, or `NO_CAUSE` if the maximum is 0. Ties go to the first cause."""
    # Prepend a 0 sentinel so that a maximum of 0 maps to NO_CAUSE.
    minutes = array(lit(0.0), *map(or_zero, causes.values()))
    position = array_position(minutes, primary_cause_minutes(causes))
    return element_at(lit([NO_CAUSE, *causes]), position.cast("int"))
