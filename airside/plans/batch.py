"""Batch pipeline that cleans, enriches, aggregates and publishes flights from a folder of CSV files.

Stages exchange data only through persisted tables, and each replaces its entire output. This makes them
idempotent, so any stage can be rerun by `run_batch` or as a task in an external scheduler.
"""

import json
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from airside.functions.numbers import or_zero
from airside.operators.cleaning import (
    rule_violations,
    cast_flight_columns,
    deduplicate,
    split_valid,
)
from airside.operators.enrichment import enrich, with_calendar
from airside.operators.revisions import unrevised
from airside.operators.summaries import SUMMARIES, roll_up
from airside.plans.stages import Retry, Stage, run_stages
from airside.plans.warehouse import PUBLISHED_NAMES, Warehouse
from airside.schema import MONTH_KEY
from airside.session import run_concurrently
from airside.sources import files
from airside.sources.csv_files import hidden_files, read_flights_csv, require_input
from airside.sources.database import Database
from airside.sources.scratch import steps

log = logging.getLogger(__name__)


def check_input(
    spark: SparkSession, input_folder: str, warehouse: Warehouse
) -> dict[str, int]:
    """Check that the folder has a readable row, then write the status file. Nothing is written on failure."""
    require_input(spark, input_folder)
    for path in (skipped := hidden_files(spark, input_folder)):
        log.warning(
            "%s is not loaded, because its name starts with a dot or an underscore",
            path,
        )
    files.write_text(
        spark,
        warehouse.status_file,
        "dataset,check_status\nraw_flights,connection_ok\n",
    )
    return {"skipped_files": len(skipped)}


def loaded_files(spark: SparkSession, warehouse: Warehouse) -> set[str]:
    """Return the paths of the CSV files read by the last full load."""
    has_file_list = files.exists(spark, warehouse.file_list)
    return (
        set(json.loads(files.read_text(spark, warehouse.file_list)))
        if has_file_list
        else set()
    )


def store_valid(raw_df: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Overwrite the cleaned table with one row per valid flight."""
    valid_df, _ = split_valid(cast_flight_columns(raw_df))
    flights = unrevised(
        warehouse.cleaned.clustered(with_calendar(deduplicate(valid_df)))
    )
    metrics = warehouse.cleaned.overwrite(flights, reports=or_zero(F.sum("reports")))
    return {
        "kept_rows": metrics["rows"],
        "duplicate_rows": metrics["reports"] - metrics["rows"],
    }


def store_rejected(raw_df: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Overwrite the rejected table and return its row count and the number of violations per rule."""
    _, rejected = split_valid(cast_flight_columns(raw_df))
    violation_counts = {
        rule: count_if(is_violated) for rule, is_violated in rule_violations().items()
    }
    metrics = warehouse.rejected.overwrite(
        warehouse.rejected.clustered(rejected), **violation_counts
    )
    return {"rejected_rows": metrics.pop("rows"), **metrics}


def write_cleaned(
    raw_df: DataFrame, warehouse: Warehouse, rejected: DataFrame | None = None
) -> dict[str, int]:
    """Write the cleaned and rejected tables, deriving all row counts from write metrics without an extra scan.

    If all invalid reports in ``raw_df`` are already materialized, pass them as ``rejected`` to save a scan.
    """
    rejected_input = raw_df if rejected is None else rejected
    writers = {
        "valid": partial(store_valid, raw_df, warehouse),
        "rejected": partial(store_rejected, rejected_input, warehouse),
    }
    metrics = run_concurrently(raw_df.sparkSession, writers)
    counts = metrics["valid"] | metrics["rejected"]
    return {
        "raw_rows": counts["kept_rows"]
        + counts["duplicate_rows"]
        + counts["rejected_rows"],
        **counts,
    }


def write_enriched(cleaned_df: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Overwrite the enriched table without a shuffle. The input should already be clustered by month."""
    return {"enriched_rows": warehouse.enriched.overwrite(enrich(cleaned_df))["rows"]}


def update_enriched(spark: SparkSession, warehouse: Warehouse) -> dict[str, int]:
    """Incrementally enrich the months that changed in the cleaned table (all months after a full load)."""
    return {
        "enriched_rows": warehouse.enriched.catch_up(spark, warehouse.cleaned, enrich)
    }


def write_summaries(enriched_df: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Overwrite the five summary tables using a single scan of the flights."""
    with steps() as materialize_step:
        return _write_summaries_from_rollup(
            materialize_step(roll_up(enriched_df)).rows, warehouse
        )


def update_summaries(spark: SparkSession, warehouse: Warehouse) -> dict[str, int]:
    """Overwrite the five summary tables using a single scan of the months that changed in the enriched table."""
    rollup_table = warehouse.totals
    num_partitions = spark.sparkContext.defaultParallelism
    rollup_table.catch_up(
        spark,
        warehouse.enriched,
        lambda flights: roll_up(flights).repartition(num_partitions, *MONTH_KEY),
    )
    return _write_summaries_from_rollup(rollup_table.read(spark), warehouse)


def _write_summaries_from_rollup(
    rollup_df: DataFrame, warehouse: Warehouse
) -> dict[str, int]:
    def write_summary(name: str) -> int:
        return warehouse.summary(name).overwrite(SUMMARIES[name](rollup_df))["rows"]

    return run_concurrently(
        rollup_df.sparkSession,
        {name: partial(write_summary, name) for name in SUMMARIES},
    )


def publish_summaries(
    spark: SparkSession, warehouse: Warehouse, database: Database
) -> dict[str, int]:
    """Atomically replace the contents of the five database tables with the stored summaries."""
    summaries = {
        table: warehouse.summary(name).read(spark)
        for name, table in PUBLISHED_NAMES.items()
    }
    return database.replace_together(summaries)


def build_load_stages(
    spark: SparkSession,
    read_raw: Callable[[], DataFrame],
    warehouse: Warehouse,
    database: Database | None,
    rejected: DataFrame | None = None,
) -> dict[str, Stage]:
    """Build the stages that follow the input check, for any raw source. Publishing is omitted without a database."""
    stages = {
        "clean": lambda: write_cleaned(read_raw(), warehouse, rejected),
        "enrich": partial(update_enriched, spark, warehouse),
        "summarize": partial(update_summaries, spark, warehouse),
    }
    if database:
        stages["publish"] = partial(publish_summaries, spark, warehouse, database)
    return stages


def load(
    raw_df: DataFrame,
    warehouse: Warehouse,
    database: Database | None,
    rejected: DataFrame | None = None,
) -> dict[str, dict[str, int]]:
    """Run each stage from `build_load_stages` once and return the row counts. See `write_cleaned` for ``rejected``."""
    stages = build_load_stages(
        raw_df.sparkSession, lambda: raw_df, warehouse, database, rejected
    )
    return {name: stage() for name, stage in stages.items()}


def run_batch(
    spark: SparkSession,
    input_folder: str,
    warehouse: Warehouse,
    database: Database | None,
    resume: bool = False,
    retry: Retry = Retry(),
) -> dict[str, dict[str, int]]:
    """Run the full pipeline and return each stage's row counts. Set ``resume`` to continue an interrupted run."""

    def run_clean_stage() -> dict[str, int]:
        counts = write_cleaned(raw_df := read_raw(), warehouse)
        files.write_text(
            spark,
            warehouse.file_list,
            json.dumps(sorted(map(files.path_of, raw_df.inputFiles()))),
        )
        return counts

    read_raw = partial(read_flights_csv, spark, input_folder)
    stages = {
        "check": partial(check_input, spark, input_folder, warehouse),
        **build_load_stages(spark, read_raw, warehouse, database),
        "clean": run_clean_stage,
    }
    return run_stages(spark, stages, warehouse.run_log, resume, retry)
