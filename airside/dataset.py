"""A directory of source tables, used as input to the built-in queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airside.operators.cleaning import clean
from airside.operators.enrichment import enrich
from airside.operators.events import live_events
from airside.operators.timeline import TIMELINE_INPUTS, with_utc_minutes
from airside.plans.warehouse import Warehouse
from airside.schema import (
    INT,
    LONG,
    NUMBER,
    RAW_FLIGHT_SCHEMA,
    REVISION_METADATA_SCHEMA,
    TEXT,
    TOPIC_RECORD_SCHEMA,
    columns,
)
from airside.sources import files
from airside.sources.tables import Table

SOURCE_SCHEMAS = {
    "flights_raw": columns(columns(source_file=TEXT), RAW_FLIGHT_SCHEMA),
    "flight_revisions": columns(REVISION_METADATA_SCHEMA, RAW_FLIGHT_SCHEMA),
    "flight_csv_lines": columns(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "flight_events": TOPIC_RECORD_SCHEMA,
    "airports": columns(
        airport_code=TEXT,
        airport_name=TEXT,
        latitude=NUMBER,
        longitude=NUMBER,
        utc_offset_minutes=INT,
    ),
    "airlines": columns(airline_code=TEXT, airline_name=TEXT),
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables in `SOURCE_SCHEMAS`, each a Parquet file or directory named ``<name>.parquet``.

    Only the tables that a query reads need to exist. The directory may also be the base path of a `Warehouse`.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a source table without transforming it."""
        return Table(self._path(name), SOURCE_SCHEMAS[name]).read(self.spark)

    def flights(self, *required_cols: str) -> DataFrame:
        """Return enriched flights with at least the flight key, ``required_cols`` and the columns derived from them.

        Reads the enriched table if a load has written one to the directory, which avoids the shuffle needed for
        cleaning. Raises an error if that table was only partially written.
        """
        enriched_table = Warehouse(self.folder).enriched
        if files.exists(self.spark, enriched_table.path):
            return enriched_table.read(self.spark)
        return enrich(clean(self.table("flights_raw"), required_cols))

    def timed_flights(self, *required_cols: str) -> DataFrame:
        """Return `flights` with departure and arrival times in UTC epoch minutes."""
        return with_utc_minutes(
            self.flights(*TIMELINE_INPUTS, *required_cols), self.table("airports")
        )

    def records(self) -> DataFrame:
        """Read the raw records of the status topic."""
        return self.table("flight_events")

    def live_events(self) -> DataFrame:
        """Return the rows the live table would contain after ingesting the entire topic."""
        return live_events(self.records())

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
