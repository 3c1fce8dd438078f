"""Entry points that run the reports on a dataset directory. Each selects only the flight columns it needs."""

from pyspark.sql import DataFrame, SparkSession

from airside.dataset import Dataset
from airside.operators import timeline
from airside.reports import (
    aircraft,
    airports,
    deliveries,
    network,
    punctuality,
    quality,
    routes,
    topic,
)
from airside.reports.continuity import daily_performance
from airside.schema import CAUSE_COLUMNS, FLIGHT_NON_KEY_COLUMNS
from airside.sources.scratch import create_scratch_folder

_CAUSE_COLUMN_NAMES = tuple(CAUSE_COLUMNS.values())
_OUTCOME_COLUMNS = ("arrdelayminutes", "cancelled")


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw flight column for missing values, unparseable numbers and value ranges."""
    return deliveries.column_profile(Dataset(spark, data_dir).table("flights_raw"))


def file_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between each input file's header and the expected columns."""
    return deliveries.header_drift(Dataset(spark, data_dir).table("flight_csv_lines"))


def duplicate_flight_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flight records and the columns in which they conflict."""
    return deliveries.duplicate_conflicts(Dataset(spark, data_dir).table("flights_raw"))


def late_report_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reporting lag, in months, for each flight month."""
    return deliveries.late_reports(Dataset(spark, data_dir).table("flights_raw"))


def flight_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights with inconsistent times, delay causes or flags per airline."""
    return quality.run_consistency_checks(
        Dataset(spark, data_dir).flights(*FLIGHT_NON_KEY_COLUMNS)
    )


def revision_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes that the revisions would make to loaded flights."""
    dataset = Dataset(spark, data_dir)
    return quality.compute_revision_changes(
        dataset.flights(*FLIGHT_NON_KEY_COLUMNS), dataset.table("flight_revisions")
    )


def airport_city_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of each airport's city name."""
    return quality.build_city_name_history(
        Dataset(spark, data_dir).flights("origincityname", "destcityname")
    )


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airports and airlines that are missing from the lookup tables."""
    dataset = Dataset(spark, data_dir)
    return quality.find_unknown_codes(
        dataset.flights(),
        dataset.live_events(),
        dataset.table("airports"),
        dataset.table("airlines"),
    )


def air_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights whose air time is an outlier for their route."""
    return quality.find_air_time_outliers(Dataset(spark, data_dir).flights("airtime"))


def route_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each route's reported distances against the great-circle distance between its airports."""
    dataset = Dataset(spark, data_dir)
    return quality.find_distance_mismatches(
        dataset.flights("distance"), dataset.table("airports")
    )


def topic_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods longer than 15 minutes in which a topic partition received no records."""
    return topic.find_idle_periods(Dataset(spark, data_dir).table("flight_events"))


def topic_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, malformed records, and late and out-of-order events per topic partition."""
    return topic.compute_partition_health(Dataset(spark, data_dir).records())


def delay_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights in each of the six delay categories per airline and year."""
    return punctuality.compute_delay_category_distribution(
        Dataset(spark, data_dir).flights(*_OUTCOME_COLUMNS)
    )


def departure_hour_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by origin airport, day of week and departure hour."""
    return punctuality.aggregate_delays_by_departure_hour(
        Dataset(spark, data_dir).flights("depdelayminutes", "arrdelayminutes")
    )


def season_weekend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of delay metrics over airline, season and weekend flag, including all subtotals."""
    return punctuality.build_season_weekend_cube(
        Dataset(spark, data_dir).flights(*_OUTCOME_COLUMNS)
    )


def cancellation_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each airline's monthly cancellations by code."""
    return punctuality.summarize_cancellation_causes(
        Dataset(spark, data_dir).flights("cancelled", "cancellationcode")
    )


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down delay minutes across all five causes per destination airport and season."""
    return punctuality.compute_delay_cause_shares(
        Dataset(spark, data_dir).flights(*_CAUSE_COLUMN_NAMES)
    )


def airline_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by monthly on-time rate."""
    return punctuality.rank_airlines_by_month(
        Dataset(spark, data_dir).flights(*_OUTCOME_COLUMNS)
    )


def chronically_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flight numbers that are delayed or cancelled more than half the time in a month."""
    return punctuality.find_chronically_delayed_flights(
        Dataset(spark, data_dir).flights(*_OUTCOME_COLUMNS)
    )


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of arrival delay per airline and year."""
    return punctuality.compute_arrival_delay_percentiles(
        Dataset(spark, data_dir).flights("arrdelay")
    )


def worst_routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airline's top five routes by delay rate."""
    return routes.find_most_delayed_routes(
        Dataset(spark, data_dir).flights("arrdelayminutes")
    )


def route_adjusted_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's mean delay with that of other airlines on the same routes."""
    return routes.compute_route_adjusted_delay(
        Dataset(spark, data_dir).flights("arrdelayminutes")
    )


def route_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year traffic growth per route."""
    return routes.compute_year_over_year_traffic(Dataset(spark, data_dir).flights())


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute airline market concentration per airport pair."""
    return routes.compute_market_concentration(Dataset(spark, data_dir).flights())


def schedule_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's schedule padding and the share of late departures that arrive on time."""
    required_cols = (
        "depdelayminutes",
        "arrdelayminutes",
        "crselapsedtime",
        "actualelapsedtime",
    )
    return routes.compute_schedule_padding(
        Dataset(spark, data_dir).flights(*required_cols)
    )


def cancellation_rebooking_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait from each cancelled flight to the next operated flight on its route."""
    return routes.compute_rebooking_waits(Dataset(spark, data_dir).timed_flights())


def approx_route_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of arrival delay per route."""
    return routes.estimate_delay_quantiles(Dataset(spark, data_dir).flights("arrdelay"))


def airport_rolling_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling four-week delay rate per airport and day."""
    return airports.rolling_delay_rate(
        Dataset(spark, data_dir).flights("arrdelayminutes")
    )


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive days with disrupted operations at each airport."""
    return airports.disruption_spells(
        Dataset(spark, data_dir).flights(*_OUTCOME_COLUMNS, "weatherdelay")
    )


def airport_congestion_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each airport's departure delay varies with hourly departure volume."""
    return airports.congestion_delays(
        Dataset(spark, data_dir).flights("depdelayminutes")
    )


def airport_peak_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's busiest 60-minute window per year."""
    return airports.peak_movements(Dataset(spark, data_dir).timed_flights())


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled and missed connections per airline and airport."""
    return airports.missed_connections(Dataset(spark, data_dir).timed_flights())


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft departing each airport from stored monthly sketches."""
    flights = Dataset(spark, data_dir).flights("tail_number")
    sketches = airports.write_aircraft_sketches(
        flights, create_scratch_folder(spark, "sketches")
    )
    return airports.estimate_distinct_aircraft(sketches.read(spark))


def flight_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's scheduled and actual departure and arrival times in UTC."""
    return timeline.flight_timeline(
        Dataset(spark, data_dir).timed_flights("tail_number")
    )


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled and actual ground time between each aircraft's consecutive legs."""
    return aircraft.turnarounds(Dataset(spark, data_dir).timed_flights("tail_number"))


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how far each delay propagated through an aircraft's subsequent legs."""
    required_cols = ("tail_number", "arrdelayminutes", *_CAUSE_COLUMN_NAMES)
    return aircraft.propagation_chains(
        Dataset(spark, data_dir).timed_flights(*required_cols)
    )


def aircraft_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly utilization per aircraft."""
    return aircraft.utilization(Dataset(spark, data_dir).timed_flights("tail_number"))


def delay_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute late-aircraft delay minutes to their root causes."""
    return aircraft.root_causes(
        Dataset(spark, data_dir).timed_flights("tail_number", *_CAUSE_COLUMN_NAMES)
    )


def airport_network_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each airport's coordinates, traffic and reach for a network map."""
    dataset = Dataset(spark, data_dir)
    return network.airport_overview(dataset.flights(), dataset.table("airports"))


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank per year."""
    return network.importance(Dataset(spark, data_dir).flights())


def airport_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airline's shortest path between every pair of airports, minimizing legs first and then miles."""
    return network.find_shortest_paths(Dataset(spark, data_dir).flights("distance"))


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's monthly network."""
    return network.find_connected_components(
        Dataset(spark, data_dir).flights("cancelled")
    )


def earliest_arrivals_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest scheduled arrival from the busiest hub per day and airport."""
    return network.find_earliest_arrivals(Dataset(spark, data_dir).timed_flights())


def extend_history_with_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily airline performance from loaded flights, falling back to live events on days without any."""
    dataset = Dataset(spark, data_dir)
    return daily_performance(
        dataset.flights(*_OUTCOME_COLUMNS),
        dataset.table("airlines"),
        dataset.live_events(),
    )
