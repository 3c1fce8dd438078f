"""Entry points for running the batch jobs and summaries on a dataset folder.

Jobs that write tables use a scratch warehouse and return the data read back from it.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airside.dataset import Dataset
from airside.functions.flights import is_cancelled
from airside.functions.numbers import or_zero
from airside.operators import summaries
from airside.plans import batch, withdrawal
from airside.plans.warehouse import Warehouse
from airside.schema import (
    CAUSE_COLUMNS,
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    MONTH_KEY,
    REVISION_METADATA_SCHEMA,
)
from airside.sources.database import get_session_database
from airside.sources.scratch import materialize, create_scratch_folder, steps
from airside.sources.versioned import create_write_session

log = logging.getLogger(__name__)

_DELAYS = ("depdelayminutes", "arrdelayminutes")


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned and rejected tables and return one typed, valid row per flight."""
    warehouse = _new_warehouse(spark)
    log.info(
        "Cleaned: %s",
        batch.write_cleaned(_read_raw_flights(spark, data_dir), warehouse),
    )
    return warehouse.cleaned.read(spark).select(*FLIGHT_COLUMNS)


def rejected_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports that fail validation, including duplicates."""
    warehouse = _new_warehouse(spark)
    batch.store_rejected(_read_raw_flights(spark, data_dir), warehouse)
    return warehouse.rejected.read(spark)


def cleaning_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the raw, kept, duplicate and rejected report counts, plus violations per rule."""
    counts = batch.write_cleaned(
        _read_raw_flights(spark, data_dir), _new_warehouse(spark)
    )
    return spark.range(1).select(
        *[lit(count).cast("long").alias(name) for name, count in counts.items()]
    )


def enrich_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned flights with calendar, delay, route and cause columns, stored in year and month partitions."""
    return _build_cleaned_and_enriched_warehouse(spark, data_dir).enriched.read(spark)


def airline_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flights, delays and cancellations by airline."""
    return summaries.airline_performance(
        Dataset(spark, data_dir).flights(*_DELAYS, "cancelled")
    )


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, delays and distance by route."""
    flights = Dataset(spark, data_dir).flights(
        *_DELAYS, "origincityname", "destcityname", "distance"
    )
    return summaries.route_performance(flights)


def airport_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure and arrival performance by airport."""
    return summaries.airport_performance(
        Dataset(spark, data_dir).flights(*_DELAYS, "cancelled")
    )


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight volume, delays and cancellations by month."""
    return summaries.monthly_trends(
        Dataset(spark, data_dir).flights(*_DELAYS, "cancelled")
    )


def delay_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flight counts and delay minutes by primary cause and year."""
    return summaries.delay_reasons(
        Dataset(spark, data_dir).flights(*CAUSE_COLUMNS.values())
    )


def latest_year_airline_report(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return airline performance for ``year`` (default: latest), reading only that year's partitions."""
    flights = _build_enriched_warehouse(spark, data_dir).flights_of_year(spark, year)
    return summaries.airline_performance(flights, within=["year"])


def withdraw_flight_file(
    spark: SparkSession, data_dir: str, source_file: str | None = None
) -> DataFrame:
    """Withdraw a file (default: the one with the most rejected reports) and return each loaded flight's outcome."""
    raw_df = _read_raw_flights(spark, data_dir)
    warehouse = _new_warehouse(spark)
    with steps() as materialize_step:
        rejected = materialize_step(withdrawal.rejected_reports(raw_df)).rows
        batch.load(raw_df, warehouse, database=None, rejected=rejected)
        before, affected_months = warehouse.cleaned.read(spark), set()
        if (
            target_file := (
                withdrawal.most_rejected_file(raw_df, rejected)
                if source_file is None
                else source_file
            )
        ) is not None:
            affected_months = withdrawal.withdraw_file(
                raw_df, target_file, warehouse, rejected=rejected
            )
    is_rewritten = warehouse.cleaned.partition_name().isin(affected_months)
    flights = withdrawal.outcomes(before, warehouse.enriched.read(spark), is_rewritten)
    return flights.select(
        *FLIGHT_KEY, "outcome", "tail_number", "arrdelayminutes", "delaycategory"
    )


def _build_cleaned_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _new_warehouse(spark)
    batch.store_valid(_read_raw_flights(spark, data_dir), warehouse)
    return warehouse


def _build_cleaned_and_enriched_warehouse(
    spark: SparkSession, data_dir: str
) -> Warehouse:
    """Build a warehouse with the cleaned table and the enriched table derived from it."""
    warehouse = _build_cleaned_warehouse(spark, data_dir)
    log.info("Enriched: %s", batch.update_enriched(spark, warehouse))
    return warehouse


def _build_enriched_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a warehouse with only the enriched table, to avoid writing every flight twice."""
    warehouse = _new_warehouse(spark)
    flights = Dataset(create_write_session(spark), data_dir).flights(*FLIGHT_COLUMNS)
    batch.write_enriched(warehouse.enriched.clustered(flights), warehouse)
    return warehouse


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(create_scratch_folder(spark, "warehouse"))


def _read_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(create_write_session(spark), data_dir).table("flights_raw")
