"""Data quality reports on cleaned flights: inconsistencies, revisions, name changes, unknown codes and outliers."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from airside.functions.calendar import month_index
from airside.functions.flights import delay_category, great_circle_miles, is_delayed
from airside.functions.numbers import or_zero
from airside.functions.text import has_text, concat_matching_names
from airside.operators.enrichment import filter_valid_dates, with_calendar
from airside.operators.quantiles import exact_quantiles, value_counts
from airside.operators.revisions import latest_revisions, split_revisions
from airside.operators.skew import broadcast_or_salted_join
from airside.schema import CAUSE_COLUMNS, FLIGHT_NON_KEY_COLUMNS, FLIGHT_KEY, ROUTE_KEY
from airside.sources.scratch import Step, materialize

# Reported minutes that differ by less than this tolerance are treated as equal.
_MINUTES_TOLERANCE = 0.01


def build_consistency_rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is true if a cleaned flight passes, or null if a required number is null."""

    def approx_equal(left: Column, right: Column) -> Column:
        return F.abs(left - right) < _MINUTES_TOLERANCE

    def clip_at_zero(signed_delay: Column) -> Column:
        return when(signed_delay < 0, 0.0).otherwise(signed_delay)

    dep_delay = col("depdelay")
    arr_delay = col("arrdelay")
    arr_delay_minutes = col("arrdelayminutes")
    air_time = col("airtime")
    elapsed_time = col("actualelapsedtime")
    return {
        "dep_minutes": approx_equal(col("depdelayminutes"), clip_at_zero(dep_delay)),
        "arr_minutes": approx_equal(arr_delay_minutes, clip_at_zero(arr_delay)),
        "elapsed": approx_equal(
            arr_delay - dep_delay, elapsed_time - col("crselapsedtime")
        ),
        "air_time": when(
            elapsed_time.isNotNull(), (air_time > 0) & (air_time <= elapsed_time)
        ),
        "cause_sum": when(
            is_delayed(arr_delay_minutes),
            approx_equal(
                arr_delay_minutes, reduce(add, map(or_zero, CAUSE_COLUMNS.values()))
            ),
        ),
        "cancel_code": (col("cancelled") == 1) == has_text(col("cancellationcode")),
    }


def run_consistency_checks(flights: DataFrame) -> DataFrame:
    """Count checked flights and violations per airline for each rule in `build_consistency_rules`."""
    rule_results = [
        struct(
            lit(rule).alias("rule_name"),
            count(passed).alias("checked"),
            count_if(~passed).alias("violations"),
        )
        for rule, passed in build_consistency_rules().items()
    ]
    airline_results = flights.groupBy("reporting_airline").agg(
        array(*rule_results).alias("outcomes")
    )
    return airline_results.select("reporting_airline", inline("outcomes"))


def compute_revision_changes(flights: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute the changes that the latest valid revisions would make to already loaded flights.

    Only the revised months of ``flights`` are read. Spark pushes that predicate down through the cleaning steps.
    """

    def to_key_value(df: DataFrame, value_col: str, *extra_cols: str) -> DataFrame:
        return df.select(
            struct(*FLIGHT_KEY).alias("flight"),
            struct(*FLIGHT_NON_KEY_COLUMNS).alias(value_col),
            *extra_cols,
        )

    valid_revisions, _ = split_revisions(revisions)
    latest = materialize(latest_revisions(valid_revisions))
    month = or_zero(month_index(col("year"), col("month")))
    revised_months = with_calendar(latest).agg(collect_set(month)).first()[0]
    old, new = col("old"), col("new")
    return (
        to_key_value(flights.filter(month.isin(revised_months)), "old")
        .join(to_key_value(latest, "new", "revision_id"), "flight")
        .filter(old != new)
        .select(
            "flight.*",
            "revision_id",
            concat_matching_names(
                {
                    name: ~old[name].eqNullSafe(new[name])
                    for name in FLIGHT_NON_KEY_COLUMNS
                }
            ).alias("changed_columns"),
            delay_category(old["cancelled"], old["arrdelayminutes"]).alias(
                "old_category"
            ),
            delay_category(new["cancelled"], new["arrdelayminutes"]).alias(
                "new_category"
            ),
            (new["arrdelayminutes"] - old["arrdelayminutes"]).alias("arr_delay_change"),
        )
    )


def build_city_name_history(flights: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each airport's city name, using the most frequent name per day.

    The window functions run on one row per airport and day, so hubs do not cause partition skew.
    """
    stacked_endpoints = expr(
        "stack(2, origin, origincityname, dest, destcityname) AS (airport_code, city_name)"
    )
    daily_names = (
        filter_valid_dates(flights)
        .select(col("flightdateparsed").alias("day"), stacked_endpoints)
        .filter(has_text(col("city_name")))
        .groupBy("airport_code", "day", "city_name")
        .count()
        .groupBy("airport_code", "day")
        .agg(F.min(struct(-col("count"), "city_name"))["city_name"].alias("city_name"))
    )
    airport_window = Window.partitionBy("airport_code").orderBy("day")
    return (
        daily_names.withColumn(
            "renamed", col("city_name") != lag("city_name").over(airport_window)
        )
        .withColumn("period", count_if("renamed").over(airport_window))
        .groupBy("airport_code", "period", "city_name")
        .agg(F.min("day").alias("day"), count("*").alias("sighted_days"))
        .select(
            "airport_code",
            col("day").alias("valid_from"),
            lead("day").over(airport_window).alias("valid_to"),
            "city_name",
            "sighted_days",
        )
    )


def find_unknown_codes(
    flights: DataFrame, events: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Count references in flights and events to airports and airlines that are missing from the lookup tables."""

    def count_unmatched_codes(
        df: DataFrame,
        dataset: str,
        dest_col: str,
        airline_col: str,
        airline_lookup_col: str,
    ) -> DataFrame:
        stack_args = (
            f"'airport', origin, 'airport', {dest_col}, 'airline', {airline_col}"
        )
        referenced_codes = df.selectExpr(f"stack(3, {stack_args}) AS (kind, value)")
        known_codes = airports.selectExpr("'airport' AS kind", "airport_code AS value")
        known_codes = known_codes.union(
            airlines.selectExpr("'airline'", airline_lookup_col)
        )
        unmatched_counts = (
            referenced_codes.dropna()
            .groupBy("kind", "value")
            .count()
            .join(known_codes, ["kind", "value"], "left_anti")
        )
        return unmatched_counts.selectExpr(
            f"'{dataset}' AS dataset", "kind", "value AS unknown_value", "count AS uses"
        )

    unmatched_flight_codes = count_unmatched_codes(
        flights, "flights", "dest", "reporting_airline", "airline_code"
    )
    return unmatched_flight_codes.union(
        count_unmatched_codes(
            events, "events", "destination", "airline", "airline_name"
        )
    )


def find_air_time_outliers(
    flights: DataFrame, min_flights: int = 10, max_score: float = 6
) -> DataFrame:
    """Find flights whose air time is more than ``max_score`` median absolute deviations (MAD) from the route median.

    The MAD is floored at one minute when scoring, so small differences on low-variance routes are not flagged.
    """
    route_keys = list(ROUTE_KEY)
    air_times = materialize(
        flights.select(*FLIGHT_KEY, "airtime").dropna(subset="airtime")
    )
    air_time_counts = value_counts(air_times, route_keys, col("airtime"))
    medians = exact_quantiles(
        air_time_counts, route_keys, {"route_median": 0.5}
    ).filter(col("occurrences") >= min_flights)
    deviations = air_time_counts.join(medians.drop("occurrences"), route_keys)
    deviations = materialize(
        deviations.withColumn("value", F.abs(col("value") - col("route_median")))
    )
    route_stats = exact_quantiles(
        deviations, [*route_keys, "route_median"], {"route_mad": 0.5}
    )
    score = (col("airtime") - col("route_median")) / greatest("route_mad", lit(1.0))
    join_key = struct(*route_keys).alias("route")
    route_stats = Step(route_stats.select(join_key, "route_median", "route_mad"))
    return (
        broadcast_or_salted_join(
            air_times.select("*", join_key), route_stats, "route", struct(*FLIGHT_KEY)
        )
        .select(
            *FLIGHT_KEY, "airtime", "route_median", "route_mad", score.alias("score")
        )
        .filter(F.abs("score") > max_score)
    )


def find_distance_mismatches(
    flights: DataFrame, airports: DataFrame, tolerance_miles: float = 10
) -> DataFrame:
    """Compare each route's reported distances with its great-circle distance and count flights outside the tolerance.

    If every flight on a route mismatches, an airport's coordinates are more likely wrong than the reported distances.
    """

    def select_coordinates(endpoint: str) -> DataFrame:
        geocoded_airports = airports.dropna(subset=["latitude", "longitude"])
        return geocoded_airports.select(
            col("airport_code").alias(endpoint),
            struct("latitude", "longitude").alias(f"{endpoint}_at"),
        )

    is_mismatch = F.abs(col("distance") - col("great_circle_miles")) > tolerance_miles
    return (
        flights.dropna(subset="distance")
        .groupBy(*ROUTE_KEY, "distance")
        .count()
        .join(select_coordinates("origin"), "origin")
        .join(select_coordinates("dest"), "dest")
        .withColumn(
            "great_circle_miles", great_circle_miles(col("origin_at"), col("dest_at"))
        )
        .groupBy(*ROUTE_KEY, "great_circle_miles")
        .agg(
            F.min("distance").alias("min_reported_miles"),
            F.max("distance").alias("max_reported_miles"),
            F.sum("count").alias("flights"),
            or_zero(F.sum(when(is_mismatch, col("count")))).alias("mismatched_flights"),
        )
    )
