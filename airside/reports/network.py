"""Graph reports on the airport network. Flights are aggregated by route before any graph algorithm runs."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_distinct,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
)

from airside.functions.calendar import epoch_minute_to_timestamp
from airside.functions.flights import is_cancelled
from airside.operators import graphs
from airside.operators.enrichment import filter_valid_dates
from airside.reports.airports import MIN_CONNECTION_MINUTES
from airside.schema import DATE, INT, LONG, MONTH_KEY, ROUTE_KEY, TEXT, columns
from airside.sources.scratch import Step, materialize, create_scratch_folder
from airside.sources.tables import Table


def airport_overview(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Summarize each airport's coordinates, traffic, airline count, direct destinations and one-stop reach."""
    route_counts = materialize(
        _drop_self_loops(flights).groupBy(*ROUTE_KEY, "reporting_airline").count()
    )
    stacked_endpoints = expr(
        "stack(2, origin, count, 0L, dest, 0L, count) AS (airport_code, departures, arrivals)"
    )
    traffic = materialize(
        route_counts.select("reporting_airline", stacked_endpoints)
        .groupBy("airport_code")
        .agg(
            F.sum("departures").alias("departures"),
            F.sum("arrivals").alias("arrivals"),
            count_distinct("reporting_airline").alias("airline_count"),
        )
        .withColumn("number", monotonically_increasing_id())
    )
    # Reachable airports are stored as bitmaps of 64-bit words, each including the airport itself. Taking the bitwise
    # OR of the neighbours' bitmaps avoids a self-join of every inbound route with every outbound route at a hub.
    edges = (
        route_counts.select(*ROUTE_KEY)
        .union(traffic.select("airport_code", "airport_code"))
        .distinct()
    )
    airport_bitmaps = traffic.selectExpr(
        "airport_code AS dest",
        "number DIV 64 AS word",
        "1L << int(number % 64) AS bits",
    )

    def expand_one_hop(bitmaps: DataFrame) -> DataFrame:
        merged = (
            edges.join(bitmaps, "dest")
            .groupBy("origin", "word")
            .agg(bit_or("bits").alias("bits"))
        )
        return merged.withColumnRenamed("origin", "dest")

    def count_reachable(bitmaps: DataFrame, output_col: str) -> DataFrame:
        return bitmaps.groupBy(col("dest").alias("airport_code")).agg(
            (F.sum(bit_count("bits")) - 1).alias(output_col)
        )

    direct_reach = expand_one_hop(airport_bitmaps)
    return (
        airports.select("airport_code", "airport_name", "latitude", "longitude")
        .join(traffic.drop("number"), "airport_code", "right")
        .join(count_reachable(direct_reach, "destinations"), "airport_code")
        .join(
            count_reachable(expand_one_hop(direct_reach), "one_stop_reach"),
            "airport_code",
        )
    )


def importance(flights: DataFrame) -> DataFrame:
    """Compute each airport's PageRank per year, weighting routes by flight count."""
    edges = (
        _drop_self_loops(filter_valid_dates(flights))
        .groupBy("year", *ROUTE_KEY)
        .agg(F.count("*").alias("weight"))
    )
    return graphs.pagerank(edges, ["year"]).withColumnRenamed("node", "airport_code")


def find_shortest_paths(flights: DataFrame) -> DataFrame:
    """Find each airline's shortest path between every pair of airports, minimizing legs first and then miles."""
    edges = (
        _drop_self_loops(flights)
        .dropna(subset=["reporting_airline", "distance"])
        .groupBy("reporting_airline", *ROUTE_KEY)
        .agg(F.min("distance").alias("length"))
    )
    paths = graphs.all_pairs_shortest_paths(edges, ["reporting_airline"])
    return paths.selectExpr(
        "reporting_airline", *ROUTE_KEY, "hops AS legs", "length AS miles"
    )


def find_connected_components(flights: DataFrame) -> DataFrame:
    """Find the connected components of each airline's monthly network, labelled by their smallest airport code."""
    graph_keys = ["reporting_airline", *MONTH_KEY]
    operated_flights = (
        filter_valid_dates(flights)
        .dropna(subset="reporting_airline")
        .filter(~is_cancelled(col("cancelled")))
    )
    node_labels = graphs.connected_components(operated_flights, graph_keys)
    component_keys = [*graph_keys, "label"]
    components = node_labels.groupBy(*component_keys).agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return node_labels.join(components, component_keys).selectExpr(
        *graph_keys, "node AS airport_code", "component", "component_size"
    )


def find_earliest_arrivals(
    timed_flights: DataFrame, source_airport: str | None = None
) -> DataFrame:
    """Find the earliest scheduled arrival from ``source_airport`` per day and airport, and the fewest legs it needs.

    The source defaults to the airport with the most departures. Iteration k finds the arrivals that are earlier with
    k legs than with fewer. Only those form the next frontier, which has one row per day and airport, so the join
    does not fan out.
    """
    spark = timed_flights.sparkSession
    arrival_keys = ["flight_date", "airport_code"]
    schedule_step = Step(
        timed_flights.filter(~col("is_cancelled") & col("sched_arr").isNotNull())
        .groupBy(col("flightdateparsed").alias("flight_date"), *ROUTE_KEY, "sched_dep")
        .agg(F.min("sched_arr").alias("sched_arr"), F.count("*").alias("flights"))
    )
    schedule = schedule_step.rows
    if source_airport is None:
        busiest_origins = (
            schedule.groupBy("origin")
            .agg(F.sum("flights").alias("flights"))
            .orderBy(desc("flights"), "origin")
        )
        source_airport = next((row.origin for row in busiest_origins.take(1)), None)

    schema = columns(flight_date=DATE, airport_code=TEXT, arrival=LONG, legs=INT)
    arrivals_table = Table(create_scratch_folder(spark, "arrivals"), schema, ("legs",))
    candidate_flights = schedule.filter(col("origin") == source_airport)
    for legs in count(1):
        best_arrivals = (
            arrivals_table.read(spark)
            .groupBy(*arrival_keys)
            .agg(F.min("arrival").alias("best"))
        )
        improved_arrivals = (
            candidate_flights.filter(col("dest") != source_airport)
            .groupBy("flight_date", col("dest").alias("airport_code"))
            .agg(F.min("sched_arr").alias("arrival"))
            .join(best_arrivals, arrival_keys, "left")
            .filter(col("best").isNull() | (col("arrival") < col("best")))
        )
        if not arrivals_table.append(improved_arrivals.withColumn("legs", lit(legs)))[
            "rows"
        ]:
            break
        frontier = arrivals_table.read_partitions(spark, [(legs,)]).withColumnRenamed(
            "airport_code", "origin"
        )
        candidate_flights = schedule.join(frontier, ["flight_date", "origin"])
        candidate_flights = candidate_flights.filter(
            col("sched_dep") >= col("arrival") + MIN_CONNECTION_MINUTES
        )
    schedule_step.discard()

    # Each iteration appends only strict improvements, so the row with the most legs has the earliest arrival.
    earliest_arrival = epoch_minute_to_timestamp(F.min("arrival")).alias(
        "earliest_arrival"
    )
    return (
        arrivals_table.read(spark)
        .groupBy(*arrival_keys)
        .agg(earliest_arrival, F.max("legs").alias("legs"))
    )


def _drop_self_loops(flights: DataFrame) -> DataFrame:
    return flights.filter(col("origin") != col("dest"))
