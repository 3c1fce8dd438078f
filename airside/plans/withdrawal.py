"""Roll back the reports that a bad source file loaded into a warehouse."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, isnull, lit, struct, when

from airside.operators.cleaning import (
    cast_flight_columns,
    group_by_flight,
    is_contested,
    split_valid,
)
from airside.operators.enrichment import with_calendar
from airside.operators.revisions import PRECEDENCE, unrevised
from airside.plans.batch import store_rejected
from airside.plans.refresh import refresh_summaries
from airside.plans.warehouse import Warehouse
from airside.schema import FLIGHT_NON_KEY_COLUMNS, FLIGHT_KEY
from airside.sources.database import Database


def withdraw_file(
    raw_df: DataFrame,
    source_file: str,
    warehouse: Warehouse,
    database: Database | None = None,
    rejected: DataFrame | None = None,
) -> set[str]:
    """Update all tables as if the reports from ``source_file`` in ``raw_df`` had never been loaded.

    Reports it superseded are restored, unless their own file was withdrawn since the last full load. Revised flights
    are unchanged. Only the file's month partitions are rewritten, and their names are returned. The operation is
    idempotent. Pass the materialized `rejected_reports` of ``raw_df`` as ``rejected`` to save a scan.
    """
    spark = raw_df.sparkSession
    cleaned_table = warehouse.cleaned
    withdrawn_files = sorted(
        {source_file, *cleaned_table.notes(spark).get("withdrawn_files", [])}
    )
    reports = with_calendar(
        split_valid(cast_flight_columns(raw_df, keep=["source_file"]))[0]
    )
    file_reports = reports.filter(col("source_file") == source_file)
    months = set(cleaned_table.partitions(spark)) & set(
        cleaned_table.partitions_of(file_reports)
    )

    stored_df = cleaned_table.read_partitions(spark, months)
    reports = reports.filter(cleaned_table.partition_name().isin(months))
    needs_reselection = is_contested(
        reports, rivals=reports.filter(_is_from_files(withdrawn_files))
    )
    reselected_df = _replace_withdrawn_reports(
        stored_df.filter(needs_reselection),
        reports.filter(needs_reselection),
        withdrawn_files,
    )
    flights = reselected_df.unionByName(
        stored_df.filter(~needs_reselection), allowMissingColumns=True
    )
    rejected_input = raw_df if rejected is None else rejected
    store_rejected(rejected_input.filter(~_is_from_files(withdrawn_files)), warehouse)
    cleaned_table.draft(
        cleaned_table.clustered(with_calendar(flights)), dropping=months
    ).commit(withdrawn_files=withdrawn_files)
    refresh_summaries(spark, warehouse, database)
    return months


def rejected_reports(raw_df: DataFrame) -> DataFrame:
    """Return the invalid reports with their ``source_file``. Casting them again leaves all values unchanged."""
    _, rejected = split_valid(cast_flight_columns(raw_df, keep=["source_file"]))
    return rejected


def most_rejected_file(
    raw_df: DataFrame, rejected: DataFrame | None = None
) -> str | None:
    """Return the ``source_file`` with the most invalid reports (first by name on ties), or None for empty input.

    If the materialized `rejected_reports` are passed as ``rejected``, ``raw_df`` is scanned only when they are empty.
    """
    rejected = rejected_reports(raw_df) if rejected is None else rejected
    counts = (
        rejected.groupBy("source_file").count().orderBy(desc("count"), "source_file")
    )
    return (counts.first() or raw_df.agg(F.min("source_file")).first())[0]


def outcomes(
    before: DataFrame, after: DataFrame, is_rewritten: Column | None = None
) -> DataFrame:
    """Return each flight key in ``before`` with its ``outcome`` (removed, replaced or unchanged) and ``after`` row.

    If given, ``is_rewritten`` limits the join to the partitions rewritten between the two snapshots.
    """
    is_rewritten = lit(True) if is_rewritten is None else is_rewritten
    join_key = struct(*FLIGHT_KEY).alias("flight")
    attributes = struct(*FLIGHT_NON_KEY_COLUMNS)
    current_df = (
        after.filter(is_rewritten)
        .select(join_key, attributes.alias("now"), "*")
        .drop(*FLIGHT_KEY)
    )
    outcome = (
        when(isnull("now"), "removed")
        .when(col("now") == col("was"), "unchanged")
        .otherwise("replaced")
    )
    joined_df = (
        before.filter(is_rewritten)
        .select(join_key, attributes.alias("was"))
        .join(current_df, "flight", "left")
    )
    unchanged_df = after.filter(~is_rewritten).withColumn("outcome", lit("unchanged"))
    return joined_df.select(
        "flight.*", outcome.alias("outcome"), *current_df.columns[2:]
    ).unionByName(unchanged_df)


def _is_from_files(source_files: Collection[str]) -> Column:
    """Build a source file predicate that is never null and can be pushed down to skip Parquet row groups."""
    return col("source_file").isNotNull() & col("source_file").isin(source_files)


def _replace_withdrawn_reports(
    stored_df: DataFrame, reports: DataFrame, withdrawn_files: Collection[str]
) -> DataFrame:
    """For each unrevised flight with a withdrawn report, use its minimum remaining report or drop it if none remain."""
    row = struct(*FLIGHT_NON_KEY_COLUMNS, *PRECEDENCE)
    candidates = unrevised(reports).select(
        *FLIGHT_KEY,
        _is_from_files(withdrawn_files).alias("affected"),
        when(~_is_from_files(withdrawn_files), row).alias("remaining")
    )
    versions = stored_df.select(*FLIGHT_KEY, row.alias("stored")).unionByName(
        candidates, allowMissingColumns=True
    )
    flights = group_by_flight(versions).agg(
        F.max("stored").alias("stored"),
        F.min("remaining").alias("remaining"),
        bool_or("affected").alias("affected"),
    )
    selected_row = when(
        col("affected") & isnull("stored.revision_id"), col("remaining")
    ).otherwise(col("stored"))
    return (
        flights.withColumn("chosen", selected_row)
        .dropna(subset="chosen")
        .select(*FLIGHT_KEY, "chosen.*")
    )
