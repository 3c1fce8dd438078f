"""Test CLI commands end to end, in the order an operator would run them. All flights and messages are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from airside import cli
from airside.plans.warehouse import Warehouse
from airside.session import temporary_settings
from airside.sources.database import Database
from tests.builders import (
    make_arrow_table,
    make_event,
    make_record,
    make_report,
    make_revision,
    write_dataset,
)
from tests.comparison import collect_sorted_rows


@pytest.fixture
def airside(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the captured stdout."""
    monkeypatch.setattr(cli, "make_session", lambda **_: spark)

    def run_cli(command_line: str) -> str:
        cli.main([arg.replace("~", str(tmp_path)) for arg in command_line.split()])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def topic(tmp_path):
    (tmp_path / "topic").mkdir()
    records = [
        make_event(1, 0),
        make_event(2, 1, status="DELAYED", delay_minutes=30),
        make_record(3, "broken"),
    ]
    pq.write_table(
        make_arrow_table("flight_events", records), tmp_path / "topic" / "first.parquet"
    )
    return tmp_path / "topic"


def test_load_revise_publish_and_report(spark, tmp_path, airside):
    (tmp_path / "input").mkdir()
    (tmp_path / "input" / "march.csv").write_text(
        f"{','.join(make_report())}\n{','.join(make_report().values())}\n"
    )
    write_dataset(
        tmp_path, flight_revisions=[make_revision(1, day=0, arrdelayminutes="45")]
    )
    database = Database.in_process(spark)

    assert list(json.loads(airside("batch ~/input ~/warehouse"))) == [
        "check",
        "clean",
        "enrich",
        "summarize",
    ]
    assert (
        json.loads(airside("revise ~/flight_revisions.parquet ~/warehouse"))["updated"]
        == 1
    )
    assert (
        json.loads(airside(f"summarize ~/warehouse --jdbc-url {database.url}"))[
            "agg_airport_performance"
        ]
        == 2
    )
    airside("query airline_performance ~/warehouse --output ~/report")

    expected = [("Z1", 1, 1, 0, 45.0, None, 100.0, 0.0)]
    assert (
        collect_sorted_rows(database.read(spark, "agg_airline_performance")) == expected
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "report"))) == expected


def test_drift_detects_header_in_file_with_multiple_splits(spark, tmp_path, airside):
    (tmp_path / "input").mkdir()
    (tmp_path / "input" / "march.csv").write_text(
        "Dest,Origin,Remark\n" + "BBB,AAA,\n" * 2000 + "BBB\n"
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        airside("drift ~/input --output ~/drift")
    drift_df = spark.read.parquet(str(tmp_path / "drift")).drop(
        "file_name", "missing_columns"
    )
    assert collect_sorted_rows(drift_df) == [(3, "remark", True, 2001, 1)]


def test_follow_raw_reports_requires_dedicated_warehouse(tmp_path, airside):
    (tmp_path / "landing").mkdir()
    pq.write_table(
        make_arrow_table("flights_raw", [make_report()]),
        tmp_path / "landing" / "march.parquet",
    )
    airside("follow flights_raw ~/landing ~/streamed --checkpoint ~/checkpoint")
    assert "Spring" in airside("query monthly_trends ~/streamed")

    (tmp_path / "loaded" / "cleaned").mkdir(parents=True)
    with pytest.raises(ValueError, match="belongs to the batch job"):
        airside("follow flights_raw ~/landing ~/loaded --checkpoint ~/other")


def test_ingest_backfill_and_chart_from_the_database(spark, topic, airside):
    jdbc_option = f"--jdbc-url {Database.in_process(spark).url}"
    airside(
        f"ingest --records ~/topic --checkpoint ~/checkpoint --quarantine ~/quarantine {jdbc_option}"
    )
    pq.write_table(
        make_arrow_table("flight_events", [make_event(0, -5)]), topic / "missed.parquet"
    )
    airside(f"backfill --records ~/topic {jdbc_option}")
    assert "|Zed Air|3     |10.0 " in airside(f"chart airline_delay {jdbc_option}")


def test_ingest_into_files_and_compact(spark, tmp_path, topic, airside):
    airside(
        "ingest --records ~/topic --checkpoint ~/checkpoint --quarantine ~/quarantine --live-folder ~/live"
    )
    airside("compact ~/live ~/archive")
    assert (
        spark.read.parquet(str(tmp_path / "archive" / "event_date=2025-01-02")).count()
        == 2
    )


def test_stream_job_learns_historical_baseline_and_prints_result(
    tmp_path, topic, airside
):
    airlines = [{"airline_code": "Z1", "airline_name": "Zed Air"}]
    write_dataset(
        tmp_path, flights_raw=[make_report(arrdelayminutes="12.5")], airlines=airlines
    )
    stdout = airside(
        "stream history_comparison ~/job --records ~/topic --checkpoint ~/checkpoint --learn-from ~"
    )
    assert stdout.count("12.5") == 2


def test_live_table_requires_folder_or_jdbc_url(airside):
    with pytest.raises(SystemExit, match="--live-folder or --jdbc-url"):
        airside("chart live_feed")


def test_streamed_revisions_match_full_rebuild(spark, tmp_path, airside):
    for dir_name in ("input", "landing"):
        (tmp_path / dir_name).mkdir()
    lines = [
        ",".join(make_report(flightdate=f"2024-0{month}-04").values())
        for month in (3, 4, 5)
    ]
    (tmp_path / "input" / "spring.csv").write_text(
        "\n".join([",".join(make_report()), *lines])
    )
    revisions = make_arrow_table(
        "flight_revisions", [make_revision(1, day=0, arrdelayminutes="45")]
    )
    pq.write_table(revisions, tmp_path / "landing" / "week.parquet")
    database = Database.in_process(spark)
    expected = [(2024, 3, "Spring", 1, 1, 0, 45.0, None, 100.0)]
    expected += [(2024, month, "Spring", 1, 0, 0, None, None, 0.0) for month in (4, 5)]

    airside("batch ~/input ~/warehouse")
    for command in (
        "follow flight_revisions ~/landing ~/warehouse --checkpoint ~/checkpoint",
        "summarize ~/warehouse",
    ):
        airside(f"{command} --jdbc-url {database.url}")
        assert (
            collect_sorted_rows(
                Warehouse(str(tmp_path / "warehouse")).current_trends.read(spark)
            )
            == expected
        )
        assert (
            collect_sorted_rows(database.read(spark, "agg_monthly_trends")) == expected
        )


def test_follow_csv_files_and_withdraw_one(spark, tmp_path, airside):
    (tmp_path / "input").mkdir()
    (tmp_path / "input" / "good.csv").write_text(
        "FlightDate,Origin,Dest\n2024-03-04,AAA,BBB\n"
    )
    (tmp_path / "input" / "bad.csv").write_text(
        "Origin,Dest,FlightDate\nXXX,BBB,2024-03-04\n"
    )
    database = Database.in_process(spark)
    airside(
        f"follow flight_files ~/input ~/warehouse --checkpoint ~/checkpoint --jdbc-url {database.url}"
    )
    assert database.read(spark, "agg_route_performance").count() == 2
    with pytest.raises(SystemExit, match="no reports of a file"):
        airside("withdraw misspelt.csv ~/input ~/warehouse")
    airside(f"withdraw bad.csv ~/input ~/warehouse --jdbc-url {database.url}")
    assert collect_sorted_rows(
        database.read(spark, "agg_route_performance").select("routeid")
    ) == [("AAA-BBB",)]
