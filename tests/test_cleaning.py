"""Test casting, validation, deduplication, enrichment and aggregation of synthetic flight reports."""

from datetime import date

import pytest
from pyspark.sql.functions import rand

from airside.dataset import Dataset
from airside.functions.numbers import parse_number
from airside.operators import summaries
from airside.operators.cleaning import clean, cast_flight_columns, split_valid
from airside.operators.enrichment import enrich
from airside.schema import ENRICHED_FLIGHT_SCHEMA, FLIGHT_SCHEMA
from tests.builders import make_df, make_report
from tests.comparison import assert_same_rows, collect_sorted_rows

FLIGHT_NUMBER_COLUMN = "flight_number_reporting_airline"


@pytest.fixture
def cleaned(spark):
    return lambda *reports: clean(make_df(spark, "flights_raw", reports))


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "-3.00": -3.0,
        "12": 12.0,
        " 14.75\t": 14.75,
        "+.5": 0.5,
        "5.": 5.0,
        "1E2": 100.0,
        "-0.00": 0,
        "-0": 0,
    }
    invalid = [
        None,
        "",
        " ",
        "-",
        "NA",
        "12,00",
        "NaN",
        "inf",
        "-Infinity",
        "1e400",
        "1d",
        "2F",
        "0x1p3",
        "0x1.00",
    ]
    invalid += ["9" * 400 + ".00", "1e400.00", "NaN.00"]
    texts_df = spark.createDataFrame(zip([*valid, *invalid]), "text string")
    actual = dict(texts_df.select("text", parse_number("text")).collect())
    assert actual == valid | dict.fromkeys(invalid)
    assert str(actual["-0.00"]) == str(actual["-0"]) == "0.0"


def test_columns_are_matched_by_name_and_missing_columns_are_null(spark):
    typed_df = cast_flight_columns(
        spark.sql("SELECT '12.00' AS Distance, 'x' AS Remark, ' aaa' AS ORIGIN")
    )
    assert typed_df.schema.simpleString() == FLIGHT_SCHEMA.simpleString()
    assert typed_df.first().asDict() == dict.fromkeys(FLIGHT_SCHEMA.names) | {
        "origin": " aaa",
        "distance": 12.0,
    }


def test_validation_splits_valid_and_rejected_reports(spark):
    valid_cases = [
        {},
        {"origin": " "},
        {"flightdate": ""},
        {"distance": "NaN"},
        {"distance": "0.01"},
    ]
    invalid_cases = [
        {"origin": None},
        {"dest": ""},
        {"flightdate": None},
        {"distance": "0"},
        {"distance": "-1", "dest": ""},
    ]
    reports = [
        make_report(number, **overrides)
        for number, overrides in enumerate(valid_cases + invalid_cases)
    ]
    valid_df, rejected_df = split_valid(
        cast_flight_columns(make_df(spark, "flights_raw", reports + reports[-1:]))
    )
    assert [
        number
        for (number,) in collect_sorted_rows(valid_df.select(FLIGHT_NUMBER_COLUMN))
    ] == list("01234")
    assert [
        number
        for (number,) in collect_sorted_rows(rejected_df.select(FLIGHT_NUMBER_COLUMN))
    ] == list("567899")


def test_deduplication_keeps_lowest_sorting_report_after_casting(cleaned):
    flights_df = cleaned(
        make_report(1, depdelay="10"),
        make_report(1, depdelay="9"),
        make_report(2, tail_number="T1", depdelay="1"),
        make_report(2, tail_number=None, depdelay="2"),
        make_report(3, tail_number="\U0001d49c"),
        make_report(3, tail_number="\uffee"),
        make_report(None, depdelay="5"),
        make_report(None, depdelay="unknown"),
    )
    expected = [
        (None, None, None),
        ("1", None, 9.0),
        ("2", None, 2.0),
        ("3", "\uffee", None),
    ]
    assert (
        collect_sorted_rows(
            flights_df.select(FLIGHT_NUMBER_COLUMN, "tail_number", "depdelay")
        )
        == expected
    )


def test_clean_is_idempotent_and_unaffected_by_row_order_or_duplicates(spark, samples):
    raw_df = Dataset(spark, str(samples / "sf0.001")).table("flights_raw")
    expected = collect_sorted_rows(clean(raw_df))
    assert (
        collect_sorted_rows(clean(raw_df.union(raw_df).orderBy(rand(1)).repartition(5)))
        == expected
    )
    assert collect_sorted_rows(clean(clean(raw_df))) == expected


def test_column_pruning_does_not_affect_deduplication(spark, awkward_dir):
    raw_df = Dataset(spark, awkward_dir).table("flights_raw")
    pruned_df = clean(raw_df, ["arrdelayminutes"])
    assert collect_sorted_rows(pruned_df) == collect_sorted_rows(
        clean(raw_df).select(*pruned_df.columns)
    )


def test_enrichment_keeps_flights_with_unparseable_dates(cleaned):
    delayed_report = make_report(
        flightdate="2023-12-31", arrdelayminutes="61", nasdelay="40", carrierdelay="21"
    )
    flights_df = enrich(cleaned(delayed_report, make_report(flightdate="31.12.2023")))
    assert flights_df.schema.simpleString() == ENRICHED_FLIGHT_SCHEMA.simpleString()
    assert collect_sorted_rows(flights_df.drop(*FLIGHT_SCHEMA.names)) == [
        (None, None, None, None, False, None, False, "Unknown", "AAA-BBB", "None"),
        (
            date(2023, 12, 31),
            2023,
            12,
            1,
            True,
            "Winter",
            True,
            "Major",
            "AAA-BBB",
            "NAS",
        ),
    ]


def test_cancelled_flights_count_in_totals_but_not_in_means(cleaned):
    flights_df = cleaned(
        make_report(1, arrdelayminutes="15"),
        make_report(2, arrdelayminutes="0"),
        make_report(3, cancelled="1.00"),
    )
    assert collect_sorted_rows(summaries.airline_performance(enrich(flights_df))) == [
        ("Z1", 3, 1, 1, 7.5, None, 33.33, 33.33)
    ]


def test_airport_arrival_or_departure_metrics_are_null_without_flights(cleaned):
    flights_df = enrich(cleaned(make_report(depdelayminutes="3", arrdelayminutes="20")))
    assert collect_sorted_rows(summaries.airport_performance(flights_df)) == [
        ("AAA", 1, 1, 0, 3.0, None, None, None, 1, 1, 100.0),
        ("BBB", None, None, None, None, 1, 1, 20.0, 1, 1, 100.0),
    ]


def test_delay_reasons_count_only_primary_cause_and_are_sorted(cleaned):
    flights_df = cleaned(
        make_report(1, carrierdelay="5"),
        make_report(2, weatherdelay="30", carrierdelay="5"),
        make_report(3, weatherdelay="1"),
        make_report(4, nasdelay="7", flightdate="someday"),
        make_report(5, carrierdelay="0"),
    )
    expected = [
        ("NAS", None, 1, 7.0),
        ("Weather", 2024, 2, 31.0),
        ("Carrier", 2024, 1, 5.0),
    ]
    assert [
        tuple(row) for row in summaries.delay_reasons(enrich(flights_df)).collect()
    ] == expected


@pytest.mark.parametrize("name", summaries.SUMMARIES)
def test_summary_from_rollup_matches_summary_from_flights(spark, samples, name):
    flights_df = Dataset(spark, str(samples / "sf0.001")).flights(*FLIGHT_SCHEMA.names)
    summarize = summaries.SUMMARIES[name]
    assert_same_rows(
        collect_sorted_rows(summarize(summaries.roll_up(flights_df))),
        collect_sorted_rows(summarize(flights_df)),
    )
