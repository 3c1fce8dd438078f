"""Command-line interface with one subcommand per job. Row counts are printed as a single line of JSON."""

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airside.catalog import EVENT_JOBS, QUERIES
from airside.dataset import SOURCE_SCHEMAS, Dataset
from airside.operators.events import live_events
from airside.plans import batch, revisions
from airside.plans.compaction import (
    TARGET_FILE_BYTES,
    compact_live_table,
    retire_events,
)
from airside.plans.stages import Retry
from airside.plans.warehouse import Warehouse
from airside.plans.withdrawal import withdraw_file
from airside.reports.dashboard import CHARTS
from airside.reports.deliveries import header_drift
from airside.session import make_session
from airside.sources.csv_files import read_flights_csv, read_lines
from airside.sources.database import SETTINGS_PREFIX, Database
from airside.sources.topic import KafkaTopic, RecordFolder
from airside.streaming import ingest
from airside.streaming.dashboard import DashboardTotals
from airside.streaming.flights import start_cleaning, start_csv_load, start_revision_run
from airside.streaming.live_tables import DatabaseLiveTable, FileLiveTable, LiveTable
from airside.streaming.progress import StreamRunner

# The database password is read from the environment to keep it out of command lines and the Spark config.
PASSWORD_ENV_VAR = "AIRSIDE_JDBC_PASSWORD"

Command = Callable[[SparkSession, argparse.Namespace], None]


def run_drift(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report schema drift by comparing the header of each CSV file in a directory with the flight schema."""
    lines_df = read_lines(spark, options.input).selectExpr(
        "file_uri AS file_name", "line_no", "line_text"
    )
    _write_or_show(header_drift(lines_df), options)


def run_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a directory of flight CSV files into a warehouse, and publish its summaries if a database is configured."""
    retry = Retry(options.retries, options.retry_pause)
    warehouse = Warehouse(options.warehouse)
    database = _get_database(spark, options)
    print(
        json.dumps(
            batch.run_batch(
                spark, options.input, warehouse, database, options.resume, retry
            )
        )
    )


def run_revise(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge revised flight records into a warehouse and re-enrich the affected months."""
    warehouse = Warehouse(options.warehouse)
    report = revisions.merge_revisions(spark.read.parquet(options.revisions), warehouse)
    batch.update_enriched(spark, warehouse)
    print(json.dumps(asdict(report)))


def run_summarize(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild a warehouse's five summary tables, and publish them if a database is configured."""
    warehouse = Warehouse(options.warehouse)
    counts = batch.update_summaries(spark, warehouse)
    if database := _get_database(spark, options):
        counts |= batch.publish_summaries(spark, warehouse, database)
    print(json.dumps(counts))


def run_follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream incoming CSV files or revisions into the published summaries, or raw records into the enriched table."""
    warehouse = Warehouse(options.warehouse)
    database = _get_database(spark, options)
    runner = _get_progress(options)
    if options.table == "flight_files":
        query = start_csv_load(spark, options.landing, warehouse, database, runner)
    else:
        landing_df = spark.readStream.schema(SOURCE_SCHEMAS[options.table]).parquet(
            options.landing
        )
        if options.table == "flight_revisions":
            query = start_revision_run(landing_df, warehouse, database, runner)
        else:
            query = start_cleaning(landing_df, warehouse, runner)
    query.awaitTermination()


def run_withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back one input file from a warehouse and its published summaries."""
    raw_df = read_flights_csv(spark, options.input).withColumnRenamed(
        "file_name", "source_file"
    )
    if raw_df.filter(raw_df.source_file == options.file).isEmpty():
        raise SystemExit(
            f"{options.input} holds no reports of a file called {options.file}"
        )
    withdraw_file(
        raw_df,
        options.file,
        Warehouse(options.warehouse),
        _get_database(spark, options),
    )


def run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append status messages to the live table and quarantine malformed ones."""
    records_df = _get_topic(options).stream(spark)
    live_table = _get_live_table(spark, options)
    quarantine = ingest.quarantine_table(options.quarantine)
    ingest.start_ingest(
        records_df, live_table, quarantine, _get_progress(options), options.preview
    ).awaitTermination()


def run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill events missing from the live table using the topic's retained records."""
    ingest.backfill(_get_topic(options).read(spark), _get_live_table(spark, options))


def run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the new batches of a file-based live table into an archive partitioned by day."""
    compact_live_table(spark, options.live, options.archive, options.target_file_bytes)


def run_retire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move events older than the cutoff from the database live table to an archive partitioned by day."""
    live_table = DatabaseLiveTable(
        _require_database(spark, options), options.live_table
    )
    print(
        json.dumps(
            {
                "moved_rows": retire_events(
                    spark, live_table, options.archive, options.before
                )
            }
        )
    )


def run_dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the database tables behind the four dashboard charts from the status stream."""
    job = DashboardTotals(options.folder, _require_database(spark, options))
    job.start(
        live_events(_get_topic(options).stream(spark)), _get_progress(options)
    ).awaitTermination()


def run_chart(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute one dashboard chart from the live table."""
    _write_or_show(
        CHARTS[options.chart](_get_live_table(spark, options).read(spark)), options
    )


def run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the status messages and output its result once all input is processed."""
    job = EVENT_JOBS[options.job](options.folder)
    if options.learn_from:
        history = Dataset(spark, options.learn_from)
        job.learn(history.flights("arrdelayminutes"), history.table("airlines"))
    job.start(
        live_events(_get_topic(options).stream(spark)), _get_progress(options)
    ).awaitTermination()
    _write_or_show(job.read(spark), options)


def run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on a dataset directory."""
    _write_or_show(QUERIES[options.name](spark, options.data), options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The selected subcommand's handler is stored in ``run``."""
    parser = argparse.ArgumentParser(
        prog="airside", description="Airline operations analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if not the one given to spark-submit"
    )
    _add_key_value_option(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Command, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        formatter = argparse.RawDescriptionHelpFormatter
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, formatter_class=formatter
        )
        subparser.set_defaults(run=run)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("drift", run_drift, _add_output_options).add_argument(
        "input", help="the folder of CSV files"
    )

    load = add_command("batch", run_batch, _add_database_options)
    load.add_argument("input", help="the folder of CSV files")
    load.add_argument("warehouse", help="the base folder of the tables")
    load.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that the last run finished",
    )
    load.add_argument(
        "--retries",
        type=int,
        default=Retry.times,
        help="further tries of a failed stage",
    )
    load.add_argument(
        "--retry-pause", type=float, default=Retry.pause_seconds, metavar="SECONDS"
    )

    revise = add_command("revise", run_revise)
    revise.add_argument(
        "revisions",
        help="Parquet files of flight reports with revision_id and delivered_at",
    )
    revise.add_argument("warehouse", help="the base folder of the tables")

    summarize = add_command("summarize", run_summarize, _add_database_options)
    summarize.add_argument("warehouse", help="the base folder of the tables")

    follow = add_command(
        "follow", run_follow, _add_progress_options, _add_database_options
    )
    tables = ("flight_files", "flight_revisions", "flights_raw")
    follow.add_argument(
        "table",
        choices=tables,
        help="CSV files, or the table that Parquet files belong to",
    )
    follow.add_argument("landing", help="the folder in which the files land")
    follow.add_argument("warehouse", help="the base folder of the tables")

    withdraw = add_command("withdraw", run_withdraw, _add_database_options)
    withdraw.add_argument(
        "file", help="the name of the faulty file, which must still be in the folder"
    )
    withdraw.add_argument("input", help="the folder of all CSV files that were loaded")
    withdraw.add_argument("warehouse", help="the base folder of the tables")

    live_ingest = add_command(
        "ingest",
        run_ingest,
        _add_topic_options,
        _add_progress_options,
        _add_live_table_options,
    )
    live_ingest.add_argument(
        "--quarantine",
        required=True,
        metavar="FOLDER",
        help="where malformed records go",
    )
    live_ingest.add_argument(
        "--preview", action="store_true", help="print the first rows of every batch"
    )

    add_command("backfill", run_backfill, _add_topic_options, _add_live_table_options)

    compact = add_command("compact", run_compact)
    compact.add_argument("live", help="the folder of the live table")
    compact.add_argument("archive", help="the folder of the archive")
    compact.add_argument("--target-file-bytes", type=int, default=TARGET_FILE_BYTES)

    retire = add_command("retire", run_retire, _add_database_options)
    retire.add_argument(
        "before",
        type=datetime.fromisoformat,
        help="the cutoff, such as 2025-01-05T00:00+00:00",
    )
    retire.add_argument("archive", help="the folder of the archive")
    retire.add_argument(
        "--live-table",
        default=DatabaseLiveTable.name,
        metavar="NAME",
        help="its name in the database",
    )

    dashboard = add_command(
        "dashboard",
        run_dashboard,
        _add_topic_options,
        _add_progress_options,
        _add_database_options,
    )
    dashboard.add_argument("folder", help="where the job keeps its totals")

    add_command(
        "chart", run_chart, _add_live_table_options, _add_output_options
    ).add_argument("chart", choices=CHARTS)

    stream = add_command(
        "stream",
        run_stream,
        _add_topic_options,
        _add_progress_options,
        _add_output_options,
    )
    stream.add_argument(
        "job", choices=EVENT_JOBS, metavar="job", help="one of those below"
    )
    stream.add_argument("folder", help="where the job keeps its tables")
    stream.add_argument(
        "--learn-from",
        metavar="FOLDER",
        help="a dataset, for the first start of a job with history",
    )
    stream.epilog = _format_help_listing(EVENT_JOBS)

    query = add_command("query", run_query, _add_output_options)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those below"
    )
    query.add_argument("data", help="the dataset folder")
    query.epilog = _format_help_listing(QUERIES)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("airside").setLevel(logging.INFO)
    options.run(
        make_session(master=options.master, settings=dict(options.conf)), options
    )


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        type=pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _format_help_listing(registry: dict[str, Callable]) -> str:
    return "\n".join(
        f"  {name:32}{entry.__doc__.splitlines()[0]}"
        for name, entry in registry.items()
    )


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-url",
        metavar="URL",
        help=f"the database, if not that of {SETTINGS_PREFIX}url",
    )
    _add_key_value_option(
        parser,
        "--jdbc-option",
        f"such as user or driver; the password is read from {PASSWORD_ENV_VAR}",
    )


def _get_database(spark: SparkSession, options: argparse.Namespace) -> Database | None:
    database = (
        Database(options.jdbc_url) if options.jdbc_url else Database.configured(spark)
    )
    if database is None:
        return None
    password = (
        {"password": os.environ[PASSWORD_ENV_VAR]}
        if PASSWORD_ENV_VAR in os.environ
        else {}
    )
    return replace(
        database, options={**database.options, **dict(options.jdbc_option), **password}
    )


def _require_database(spark: SparkSession, options: argparse.Namespace) -> Database:
    if database := _get_database(spark, options):
        return database
    raise SystemExit("This command needs --jdbc-url")


def _add_live_table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--live-folder",
        metavar="FOLDER",
        help="keep the live table as files, not in the database",
    )
    parser.add_argument(
        "--live-table",
        default=DatabaseLiveTable.name,
        metavar="NAME",
        help="its name in the database",
    )
    _add_database_options(parser)


def _get_live_table(spark: SparkSession, options: argparse.Namespace) -> LiveTable:
    if options.live_folder:
        return FileLiveTable(options.live_folder)
    if database := _get_database(spark, options):
        return DatabaseLiveTable(database, options.live_table)
    raise SystemExit("The live table needs --live-folder or --jdbc-url")


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="the status topic"
    )
    source.add_argument(
        "--records", metavar="FOLDER", help="Parquet files of topic records"
    )
    _add_key_value_option(parser, "--source-option", "such as maxOffsetsPerTrigger")


def _get_topic(options: argparse.Namespace) -> KafkaTopic | RecordFolder:
    read_options = dict(options.source_option)
    return (
        KafkaTopic(*options.kafka, read_options)
        if options.kafka
        else RecordFolder(options.records, read_options)
    )


def _add_progress_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint",
        required=True,
        metavar="FOLDER",
        help="where progress is recorded",
    )
    parser.add_argument(
        "--interval",
        help="such as '10 seconds', to run until stopped and not until caught up",
    )


def _get_progress(options: argparse.Namespace) -> StreamRunner:
    return StreamRunner(options.checkpoint, options.interval)


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the whole result, as Parquet",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print without --output"
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)
