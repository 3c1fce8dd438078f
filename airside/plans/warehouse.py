"""Locations and schemas of the tables written by the batch jobs."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airside.operators.summaries import ROLLUP_SCHEMA
from airside.schema import (
    ENRICHED_FLIGHT_SCHEMA,
    FLIGHT_SCHEMA,
    INT,
    LONG,
    MONTH_KEY,
    NUMBER,
    REVISION_METADATA_SCHEMA,
    TEXT,
    columns,
)
from airside.sources.tables import Table
from airside.sources.versioned import VersionedTable

SUMMARY_SCHEMAS = {
    "airline_performance": columns(
        reporting_airline=TEXT,
        total_flights=LONG,
        delayed_flights=LONG,
        cancelled_flights=LONG,
        avg_arr_delay_min=NUMBER,
        avg_dep_delay_min=NUMBER,
        delay_rate_pct=NUMBER,
        cancellation_rate_pct=NUMBER,
    ),
    "route_performance": columns(
        routeid=TEXT,
        origin=TEXT,
        origincityname=TEXT,
        dest=TEXT,
        destcityname=TEXT,
        total_flights=LONG,
        delayed_flights=LONG,
        avg_arr_delay_min=NUMBER,
        avg_dep_delay_min=NUMBER,
        avg_distance_miles=NUMBER,
    ),
    "airport_performance": columns(
        airportcode=TEXT,
        dep_total_flights=LONG,
        dep_delayed_flights=LONG,
        dep_cancelled_flights=LONG,
        avg_dep_delay_min=NUMBER,
        arr_total_flights=LONG,
        arr_delayed_flights=LONG,
        avg_arr_delay_min=NUMBER,
        total_flights=LONG,
        total_delayed_flights=LONG,
        overall_delay_rate_pct=NUMBER,
    ),
    "monthly_trends": columns(
        year=INT,
        month=INT,
        season=TEXT,
        total_flights=LONG,
        total_delayed=LONG,
        total_cancelled=LONG,
        avg_arr_delay_min=NUMBER,
        avg_dep_delay_min=NUMBER,
        delay_rate_pct=NUMBER,
    ),
    "delay_reasons": columns(
        primarydelayreason=TEXT,
        year=INT,
        incident_count=LONG,
        total_delay_minutes=NUMBER,
    ),
}

# Database table name for each summary.
PUBLISHED_NAMES = {name: f"agg_{name}" for name in SUMMARY_SCHEMAS}


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under a common base path."""

    base: str

    @property
    def status_file(self) -> str:
        """Path of the CSV file that records a successful input check."""
        return f"{self.base}/input_check.csv"

    @property
    def file_list(self) -> str:
        """Path of the manifest listing the CSV files read by the last full load."""
        return f"{self.base}/loaded_files.json"

    @property
    def run_log(self) -> str:
        """Path of the log of completed stages for the current load."""
        return f"{self.base}/run_log.jsonl"

    @property
    def cleaned(self) -> VersionedTable:
        """One row per flight, partitioned by month so that revisions rewrite only the affected months."""
        return VersionedTable(
            f"{self.base}/cleaned",
            columns(FLIGHT_SCHEMA, REVISION_METADATA_SCHEMA, year=INT, month=INT),
            MONTH_KEY,
        )

    @property
    def rejected(self) -> Table:
        """All raw reports that failed validation."""
        return Table(f"{self.base}/rejected", FLIGHT_SCHEMA)

    @property
    def rejected_revisions(self) -> Table:
        """All revisions that failed validation."""
        return Table(
            f"{self.base}/rejected_revisions",
            columns(FLIGHT_SCHEMA, REVISION_METADATA_SCHEMA),
        )

    @property
    def enriched(self) -> VersionedTable:
        """The cleaned flights with their derived columns."""
        return VersionedTable(
            f"{self.base}/enriched", ENRICHED_FLIGHT_SCHEMA, MONTH_KEY
        )

    @property
    def totals(self) -> VersionedTable:
        """Monthly rollup of the enriched table. Summaries aggregate it, so only changed months are recomputed."""
        return VersionedTable(f"{self.base}/totals", ROLLUP_SCHEMA, MONTH_KEY)

    @property
    def current_trends(self) -> VersionedTable:
        """The monthly summary, partitioned by month and updated as revisions are applied."""
        return VersionedTable(
            f"{self.base}/current_monthly_trends",
            SUMMARY_SCHEMAS["monthly_trends"],
            MONTH_KEY,
        )

    def summary(self, name: str) -> Table:
        """Return the summary table for ``name``, a key of `SUMMARY_SCHEMAS`."""
        return Table(f"{self.base}/summaries/{name}", SUMMARY_SCHEMAS[name])

    def flights_of_year(
        self, spark: SparkSession, year: int | None = None
    ) -> DataFrame:
        """Read one year (default: latest) of the enriched table without listing or opening other years' files."""
        matches = [
            re.fullmatch(r"year=(\d+)/.*", name)
            for name in self.enriched.partitions(spark)
        ]
        year_by_partition = {match[0]: int(match[1]) for match in matches if match}
        target_year = (
            max(year_by_partition.values(), default=None) if year is None else year
        )
        return self.enriched.read_partitions(
            spark,
            [
                name
                for name in year_by_partition
                if year_by_partition[name] == target_year
            ],
        )
