"""Test the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from airside.catalog import QUERIES
from airside.dataset import Dataset
from airside.operators.events import is_within_time_tolerance
from airside.plans import batch
from airside.plans.warehouse import Warehouse
from airside.session import temporary_settings
from tests.builders import make_df, make_report


@pytest.fixture
def plan_of(spark, samples, capsys):
    def explain(
        query_name: str, data_dir: str = str(samples / "sf0.001"), mode: str = "simple"
    ) -> str:
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            QUERIES[query_name](spark, data_dir).explain(mode)
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return set(re.findall(r"(\w+):", schema))


def test_route_competition_scans_only_key_and_validation_columns(plan_of):
    key_columns = {
        "flightdate",
        "reporting_airline",
        "flight_number_reporting_airline",
        "origin",
        "dest",
        "crsdeptime",
    }
    assert get_scanned_columns(plan_of("route_competition")) == key_columns | {
        "distance"
    }


def test_duplicate_flights_are_partially_aggregated_before_shuffle(plan_of):
    _, before_first_shuffle = plan_of("airline_performance").rsplit("Exchange", 1)
    assert "partial_min" in before_first_shuffle
    assert re.search(r"PushedFilters: \[.*IsNotNull\(origin\)", before_first_shuffle)


@pytest.mark.parametrize(
    "name", ["airline_performance", "delay_reasons", "flight_consistency_checks"]
)
def test_generated_methods_stay_below_jit_size_limit(spark, plan_of, name):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan_of(name, mode="codegen")
        )
    assert max(map(int, method_sizes)) < 8000


def test_airport_departures_and_arrivals_use_one_scan_and_no_join(plan_of):
    plan = plan_of("airport_performance")
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_warehouse_summary_scans_five_columns_and_shuffles_only_aggregates(
    spark, tmp_path, plan_of
):
    warehouse = Warehouse(str(tmp_path))
    batch.store_valid(make_df(spark, "flights_raw", [make_report()]), warehouse)
    batch.write_enriched(warehouse.cleaned.read(spark), warehouse)
    plan = plan_of("airline_performance", warehouse.base)
    assert get_scanned_columns(plan) == {
        "reporting_airline",
        "depdelayminutes",
        "arrdelayminutes",
        "cancelled",
        "isdelayed",
    }
    assert plan.count("Exchange") == 1


def test_revision_audit_cleans_only_revised_months(plan_of):
    plan_above_scan, _ = plan_of("revision_change_audit").split("flights_raw.parquet")
    scan_parent = plan_above_scan.splitlines()[-2]
    assert "Filter" in scan_parent and "month(" in scan_parent


def test_event_time_filter_does_not_duplicate_parsing_expressions(
    spark, samples, capsys
):
    Dataset(spark, str(samples / "sf0.001")).live_events().filter(
        is_within_time_tolerance()
    ).explain()
    after_parsing, _ = capsys.readouterr().out.split("Generate")
    assert "Filter" in after_parsing and "RLIKE" not in after_parsing


def test_missed_connections_avoids_self_join(plan_of):
    plan = plan_of("missed_connections")
    assert plan.count("flights_raw.parquet") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "name", ["flight_timeline", "unknown_code_report", "revision_change_audit"]
)
def test_joins_do_not_force_broadcast(spark, plan_of, name):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(name)
    assert "Join" in plan and not re.search("Broadcast|Cartesian", plan)
