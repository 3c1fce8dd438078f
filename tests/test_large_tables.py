"""Test that large-table code paths match small-table results while sorting or shuffling few rows. Data is synthetic."""

import re
from pathlib import Path

import pytest

from airside.catalog import QUERIES
from airside.operators import cleaning, ordered, skew
from airside.operators.events import live_events
from airside.plans import batch
from airside.plans.warehouse import Warehouse
from airside.session import create_isolated_session, temporary_settings
from airside.sources import files
from airside.sources.scratch import Step
from airside.sources.tables import Table
from tests.builders import make_df, make_report, make_revision, write_dataset
from tests.comparison import collect_sorted_rows


class StepReached(Exception):
    """Raised to abort a job at the step under test. Holds the step's input DataFrame."""


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(cleaning, "MAX_SORTED_BYTES", 0, raising=False)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write 40 March flights and one April flight, plus a faulty file that supersedes the first report and adds a flight."""
    common_fields = {
        "tail_number": "N2",
        "crselapsedtime": "60",
        "arrdelayminutes": "20",
    }
    valid_reports = [make_report(number, **common_fields) for number in range(40)] + [
        make_report(flightdate="2024-04-01", **common_fields)
    ]
    faulty_reports = [
        make_report(0, tail_number="N1", cancelled="1"),
        make_report(None),
        make_report(dest=None),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("large"),
        flights_raw=valid_reports
        + [row | {"source_file": "faulty.csv"} for row in faulty_reports],
        flight_revisions=[
            make_revision(1, 0, number=5),
            make_revision(2, 0, number=None),
            make_revision(3, 0, number=99),
        ],
        airports=[
            {"airport_code": code, "utc_offset_minutes": 0} for code in ("AAA", "BBB")
        ],
    )


@pytest.fixture
def shuttle(tmp_path, monkeypatch):
    """Write one aircraft's 13 delayed legs between two airports, two per bucket. The middle leg has no tail number."""
    monkeypatch.setattr(ordered, "_PIECE_BITS", 1)
    delay_fields = {
        "crselapsedtime": "30",
        "arrdelayminutes": "20",
        "carrierdelay": "5",
        "lateaircraftdelay": "15",
    }
    routes = [
        {"origin": "AAA", "dest": "BBB", "arrdelay": "20"},
        {"origin": "BBB", "dest": "AAA", "depdelay": "15"},
    ]
    legs = [
        make_report(
            hour,
            crsdeptime=f"{hour:02d}00",
            tail_number="N1",
            **routes[hour % 2],
            **delay_fields,
        )
        for hour in range(13)
    ]
    legs[6]["tail_number"] = None
    airports = [
        {"airport_code": code, "utc_offset_minutes": 0} for code in ("AAA", "BBB")
    ]
    return write_dataset(tmp_path, flights_raw=legs, airports=airports)


@pytest.fixture
def given_to(spark, folder, monkeypatch):
    """Return a helper that captures the DataFrame a query passes to the given module function."""

    def capture_input(query_name, module, function_name):
        def abort_with_input(input_df, *_):
            raise StepReached(input_df)

        with monkeypatch.context() as patch, pytest.raises(StepReached) as exc_info:
            patch.setattr(module, function_name, abort_with_input)
            QUERIES[query_name](spark, folder)
        return exc_info.value.args[0]

    return capture_input


@pytest.mark.parametrize(
    "name",
    [
        "withdraw_flight_file",
        "aircraft_rotation_repair",
        "aircraft_turnarounds",
        "clean_flights",
        "cleaning_run_metrics",
        "latest_year_airline_report",
        "arrival_delay_model",
        "airport_delay_clusters",
        "delay_propagation_chains",
        "delay_root_causes",
        "aircraft_utilization",
        "chronically_delayed_flights",
    ],
)
def test_deduplication_sorts_only_reports_with_duplicate_flight_keys(given_to, name):
    candidates_df = given_to(name, cleaning, "group_by_flight")
    assert collect_sorted_rows(
        candidates_df.select("flight_number_reporting_airline")
    ) == [("0",), ("0",)]


def test_isolated_session_inherits_session_level_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    with temporary_settings(
        session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        session.conf.set("spark.executor.memory", "3g")
    assert (
        create_isolated_session(session, {}).conf.get("spark.sql.session.timeZone")
        == "Asia/Tokyo"
    )


def test_missed_connections_shuffles_flights_and_aggregates_once_each(
    spark, folder, tmp_path, capsys
):
    warehouse = Warehouse(write_dataset(tmp_path, base=Path(folder)))
    delayed_inbound = make_report(
        crsdeptime="2200", crselapsedtime="60", arrdelay="100"
    )
    outbound = [
        ("CCC", "0005"),
        ("AAA", "0005"),
        ("CCC", "0109"),
        ("CCC", "0110"),
        ("CCC", "0200"),
        ("CCC", "0201"),
    ]
    outbound = [
        make_report(
            flightdate="2024-03-05", origin="BBB", dest=dest, crsdeptime=dep_time
        )
        for dest, dep_time in outbound
    ]
    batch.write_enriched(
        cleaning.clean(make_df(spark, "flights_raw", [delayed_inbound, *outbound])),
        warehouse,
    )
    connections_df = QUERIES["missed_connections"](spark, warehouse.base)
    connections_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    assert collect_sorted_rows(connections_df) == [("BBB", "Z1", 2024, 3, 4, 2, 0.5)]


def test_rotation_segments_span_buckets_with_legs_materialized_only_twice(
    spark, shuttle, monkeypatch
):
    row_counts = []
    segment_lengths = []
    original_init = Step.__init__

    def spy_init(step, rows, **metrics):
        original_init(step, rows, **metrics)
        row_counts.append(step.count)
        if "legs" in rows.columns:
            segment_lengths.append(
                sorted(legs for (legs,) in step.rows.select("legs").dropna().collect())
            )

    monkeypatch.setattr(Step, "__init__", spy_init)
    repaired_df = QUERIES["aircraft_rotation_repair"](spark, shuttle)
    assert (
        collect_sorted_rows(repaired_df.select("tail_number", "repair"))
        == [("N1", "filled")] + [("N1", "kept")] * 12
    )
    assert segment_lengths[0] == [1, 6, 6]
    assert row_counts.count(13) == 2


@pytest.mark.parametrize(
    "name",
    [
        "enrich_flights",
        "clean_flights",
        "cleaning_run_metrics",
        "aircraft_utilization",
        "chronically_delayed_flights",
    ],
)
def test_deduplication_bloom_filter_scales_with_table_size(given_to, monkeypatch, name):
    filter_sizes_mb = []

    def spy_possibly_in(rows, column, tested, words=skew.MAX_BROADCAST_BYTES // 8):
        filter_sizes_mb.append(words * 8 >> 20)
        return skew.possibly_in(rows, column, tested, words)

    monkeypatch.setattr(cleaning, "possibly_in", spy_possibly_in)
    for table_bytes in (1 << 20, 1 << 40, 6 << 30, 2 << 30):
        monkeypatch.setattr(files, "size_in_bytes", lambda *_, size=table_bytes: size)
        candidates_df = given_to(name, cleaning, "group_by_flight")
    assert filter_sizes_mb == [4, 32, 24, 8]
    assert collect_sorted_rows(
        candidates_df.select("flight_number_reporting_airline")
    ) == [("0",), ("0",)]
