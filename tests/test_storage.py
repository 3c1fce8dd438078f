"""Test Parquet tables, scratch directories and the relational database."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, raise_error

from airside.schema import INT, TEXT, columns
from airside.session import temporary_settings
from airside.sources import scratch
from airside.sources.database import Database, get_session_database
from airside.sources.deltas import DeltaTable
from airside.sources.manifest import UncommittedTableError
from airside.sources.replay import build_delivery_filters
from airside.sources.tables import Table
from airside.sources.versioned import VersionedTable
from tests.comparison import collect_sorted_rows

NOTES = columns(month=INT, note=TEXT)
JOB_FAILURE_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), NOTES).coalesce(1)


@pytest.fixture
def table(tmp_path, notes):
    versioned_table = VersionedTable(str(tmp_path / "notes"), NOTES, ("month",))
    versioned_table.overwrite(notes((None, "old"), (1, "old"), (2, "old")))
    return versioned_table


def test_overwrite_returns_row_count_and_metrics(spark, table, notes):
    assert table.overwrite(notes((3, "a"), (3, None)), known=count("note")) == {
        "rows": 2,
        "known": 1,
    }
    assert collect_sorted_rows(table.read(spark)) == [(3, None), (3, "a")]


def test_empty_overwrite_leaves_table_readable(spark, table, notes):
    assert table.overwrite(notes()) == {"rows": 0}
    assert table.read(spark).isEmpty()


def test_replace_partitions_overwrites_only_partitions_in_input(spark, table, notes):
    table.replace_partitions(notes((None, "new"), (3, "new")), dropping=["month=2"])
    assert collect_sorted_rows(table.read(spark)) == [
        (None, "new"),
        (1, "old"),
        (3, "new"),
    ]


def test_read_partitions_prunes_other_partitions(spark, table, notes):
    df = table.read_partitions(
        spark, table.partitions_of(notes((None, ""), (2, ""), (9, "")))
    )
    assert collect_sorted_rows(df) == [(None, "old"), (2, "old")]
    assert len(df.inputFiles()) == 2


def test_failed_merge_leaves_table_unchanged(spark, table, notes):
    with pytest.raises(JOB_FAILURE_ERRORS):
        table.merge(
            notes((1, "new")),
            lambda df: df.withColumn("note", raise_error("note").cast("string")),
        )
    assert collect_sorted_rows(table.read(spark)) == [
        (None, "old"),
        (1, "old"),
        (2, "old"),
    ]


def test_merge_retry_after_crash_before_commit_loses_no_data(spark, table, notes):
    original_rows = collect_sorted_rows(table.read(spark))
    table.draft(notes((1, "lost"), (2, "lost"), (3, "lost")))
    # Simulate a job that crashed while writing the manifest.
    Path(table.path, "_manifest_0.json").write_text('{"versions": {"month=1": 1, "mon')
    assert collect_sorted_rows(table.read(spark)) == original_rows
    table.merge(notes((2, "other")), DataFrame.distinct)
    assert collect_sorted_rows(table.read(spark)) == [*original_rows, (2, "other")]


def test_reader_keeps_its_snapshot_and_concurrent_writer_is_rejected(
    spark, table, notes
):
    snapshot_df = table.read(spark)
    pending_write = table.draft(notes((5, "slow")))
    table.overwrite(notes((1, "new")))
    assert collect_sorted_rows(snapshot_df) == [(None, "old"), (1, "old"), (2, "old")]
    with pytest.raises(RuntimeError, match="only one writer"):
        pending_write.commit()


def test_batch_merge_is_idempotent_and_rejects_mismatched_checkpoint(
    spark, table, notes
):
    for batch_id in (0, 1, 1):
        table.merge(notes((7, f"batch {batch_id}")), lambda df: df, batch_id)
    assert collect_sorted_rows(table.read_partitions(spark, ["month=7"])) == [
        (7, "batch 0"),
        (7, "batch 1"),
    ]
    with pytest.raises(RuntimeError, match="not this table's own"):
        table.merge(notes((7, "started over")), lambda df: df, 0)
    table.overwrite(notes())
    assert table.notes(spark) == {}


def test_derived_table_syncs_changed_new_and_dropped_partitions(
    spark, tmp_path, table, notes
):
    derived = VersionedTable(str(tmp_path / "derived"), NOTES, ("month",))
    with pytest.raises(UncommittedTableError):
        derived.read(spark)
    assert derived.catch_up(spark, table, lambda df: df) == 3
    table.replace_partitions(notes((1, "new"), (3, "new")), dropping=["month=2"])
    assert [derived.catch_up(spark, table, lambda df: df) for _ in range(2)] == [2, 0]
    assert collect_sorted_rows(derived.read(spark)) == collect_sorted_rows(
        table.read(spark)
    )


def test_deltas_are_compacted_and_directories_reused(spark, tmp_path, notes):
    log = DeltaTable(str(tmp_path / "log"), NOTES, ("month",), fan_in=2)
    for batch_id in [*range(12), 11]:
        log.add(notes((batch_id, "once")), batch_id)
    assert collect_sorted_rows(log.read(spark)) == [
        (batch_id, "once") for batch_id in range(12)
    ]
    assert (
        len(log.read(spark).inputFiles()) == 2
        and len(list(tmp_path.glob("log/delta_*"))) <= 8
    )


def test_scratch_tables_are_deleted_on_exception(notes):
    with pytest.raises(OSError), scratch.steps() as materialize:
        (file_uri,) = materialize(notes((1, "a"))).rows.inputFiles()
        raise OSError
    assert not Path(file_uri.removeprefix("file:")).parent.exists()


def test_nul_character_is_replaced_only_for_databases_that_reject_it(notes):
    # The JDBC URLs are dummy values.
    for url, expected in {
        "jdbc:postgresql://db.invalid/air": "a\ufffd",
        "jdbc:derby:memory:none": "a\0",
    }.items():
        assert collect_sorted_rows(Database(url).storable(notes((1, "a\0")))) == [
            (1, expected)
        ]


def test_append_does_not_commit_task_output_from_killed_job(spark, tmp_path, notes):
    log = Table(str(tmp_path / "log"), NOTES)
    # Simulate a killed job: finished tasks stage their files here until the job commits.
    notes((1, "once")).write.parquet(f"{log.path}/_temporary/0/task_killed")
    log.append(notes((1, "once")))
    assert collect_sorted_rows(log.read(spark)) == [(1, "once")]


def test_replayed_batch_overwrites_previous_attempt(spark, tmp_path, notes):
    log = Table(str(tmp_path / "log"), NOTES)
    assert log.read_or_empty(spark).isEmpty()
    for batch_id, note in [(0, "first"), (1, "lost"), (1, "second")]:
        log.append_batch(notes((1, note)), batch_id)
    assert collect_sorted_rows(log.read(spark)) == [(1, "first"), (1, "second")]


def test_intermediate_results_are_written_to_checkpoint_dir(spark, notes):
    (file_uri,) = scratch.materialize(notes((1, "a"))).inputFiles()
    assert file_uri.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


@pytest.mark.parametrize(
    "arrivals", [[], [None], [5] * 9, [None, *range(30), *[7] * 20]]
)
def test_every_row_matches_exactly_one_delivery_filter(notes, arrivals):
    history_df = notes(*[(arrival, "row") for arrival in arrivals])
    delivered_rows = [
        row
        for predicate in build_delivery_filters(history_df, "month", 3)
        for row in collect_sorted_rows(history_df.filter(predicate))
    ]
    assert delivered_rows == collect_sorted_rows(history_df)


def test_database_replace_preserves_text_and_overwrites_previous_load(spark, notes):
    database = Database.in_process(spark)
    df = notes(
        (None, None),
        (1, ""),
        (2, "blanks  "),
        (3, "Aérea \U0001d49c 'Z'"),
        (4, "ü" * 40_000),
    )
    database.replace(notes((9, "earlier load")), "notes")
    assert database.replace(df, "notes") == 5
    assert collect_sorted_rows(database.read(spark, "notes")) == collect_sorted_rows(df)


def test_failed_load_keeps_previous_data_and_drops_staging_table(spark, notes):
    database = Database.in_process(spark)
    database.replace(notes((1, "good")), "notes")
    with pytest.raises(JOB_FAILURE_ERRORS):
        database.replace(
            notes((2, "bad")).withColumn("note", raise_error("note").cast("string")),
            "notes",
        )
    assert collect_sorted_rows(database.read(spark, "notes")) == [(1, "good")]
    user_tables_query = (
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') own"
    )
    assert collect_sorted_rows(database.read(spark, user_tables_query)) == [("NOTES",)]


def test_rows_duplicated_by_task_retry_are_not_published(spark, notes):
    class DuplicatingDatabase(Database):
        def append(self, rows, table):
            super().append(rows.union(rows), table)

    database = DuplicatingDatabase.in_process(spark)
    with pytest.raises(RuntimeError, match="2 rows instead of 1"):
        database.replace(notes((1, "once")), "notes")
    assert database.read(spark, "notes").isEmpty()


def test_connection_settings_come_from_session_and_repr_hides_password(spark):
    # The JDBC URL and password are dummy values.
    settings = {
        "spark.airside.jdbc.url": "jdbc:postgresql://db.invalid/air",
        "spark.airside.jdbc.password": "made-up",
    }
    with temporary_settings(spark, settings):
        database = get_session_database(spark)
    assert (database.url, database.options) == (
        "jdbc:postgresql://db.invalid/air",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)
    assert Database.configured(spark) is None
