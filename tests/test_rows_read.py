"""Test that jobs avoid redundant scans and preserve malformed rows. All flights and corrupt values are synthetic."""

from collections.abc import Callable

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from airside.dataset import Dataset
from airside.operators import cleaning
from airside.plans import batch, queries, withdrawal
from airside.plans.warehouse import Warehouse
from airside.sources.tables import Table
from tests.builders import make_arrow_table, make_df, make_report, write_dataset
from tests.comparison import collect_sorted_rows


def count_input_rows_per_stage(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run ``action`` and return the number of input rows that each stage reads from its sources."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    ]


def test_withdrawal_scans_raw_table_for_invalid_reports_once(spark, tmp_path):
    reports = [make_report()] * 100 + [
        make_report(2, source_file="faulty.csv"),
        make_report(dest=None, source_file="faulty.csv"),
    ]
    data_dir = write_dataset(tmp_path, flights_raw=reports)
    input_counts = count_input_rows_per_stage(
        spark, lambda: queries.withdraw_flight_file(spark, data_dir)
    )
    # One scan each for the invalid reports, the valid reports, the file's months and the reports it superseded.
    assert sum(count >= len(reports) for count in input_counts) == 4


def test_withdrawal_reads_keys_only_from_matching_row_groups(
    spark, tmp_path, monkeypatch
):
    reports = [
        make_report(number, source_file="faulty.csv" if number < 10 else "march.csv")
        for number in range(50)
    ]
    pq.write_table(
        make_arrow_table("flights_raw", reports),
        tmp_path / "flights_raw.parquet",
        row_group_size=10,
    )
    raw_df = Dataset(spark, str(tmp_path)).table("flights_raw")
    warehouse = Warehouse(str(tmp_path / "tables"))
    input_counts = []

    def spy_is_contested(df, withdrawn_df):
        input_counts.extend(count_input_rows_per_stage(spark, withdrawn_df.collect))
        return cleaning.is_contested(df, withdrawn_df)

    monkeypatch.setattr(withdrawal, "is_contested", spy_is_contested)
    batch.store_valid(raw_df, warehouse)
    withdrawal.withdraw_file(raw_df, "faulty.csv", warehouse)
    assert sum(input_counts) == 10


def test_withdrawal_preserves_malformed_and_duplicate_reports_from_other_files(
    spark, tmp_path, monkeypatch
):
    edge_case_delays = (
        None,
        "",
        "NA",
        "-0",
        "0.1",
        " 12 ",
        "1e300",
        "5e-324",
        "1e999",
        "123456789012345678.00",
    )
    invalid_reports = [
        make_report(dest=None, depdelay=delay) for delay in edge_case_delays
    ] * 2 + [make_report(None, distance="-1e-9"), {}]
    other_reports = [
        *invalid_reports,
        make_report(None, source_file=None, tail_number="N2"),
        make_report(flightdate="soon"),
    ]
    faulty_reports = [
        row | {"source_file": "faulty.csv"}
        for row in [
            *invalid_reports * 2,
            make_report(None, tail_number="N1"),
            make_report(2),
        ]
    ]
    warehouse = Warehouse(str(tmp_path / "tables"))
    rebuilt = Warehouse(str(tmp_path / "rebuilt"))
    monkeypatch.setattr(queries, "_new_warehouse", lambda _: warehouse)
    queries.withdraw_flight_file(
        spark, write_dataset(tmp_path, flights_raw=other_reports + faulty_reports)
    )

    assert batch.write_cleaned(make_df(spark, "flights_raw", other_reports), rebuilt)[
        "rejected_rows"
    ] == len(invalid_reports)
    assert collect_sorted_rows(warehouse.rejected.read(spark)) == collect_sorted_rows(
        rebuilt.rejected.read(spark)
    )
    assert collect_sorted_rows(warehouse.cleaned.read(spark)) == collect_sorted_rows(
        rebuilt.cleaned.read(spark)
    )
