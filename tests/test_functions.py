"""Value-level tests for the column expressions. The malformed strings are synthetic."""

from collections.abc import Callable
from datetime import date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col

from airside.functions import calendar, flights, numbers, text
from airside.schema import CAUSE_COLUMNS
from airside.session import temporary_settings
from tests.comparison import collect_sorted_rows


@pytest.fixture
def check(spark):
    """Check an expression against ``cases``, a mapping from inputs of the given ``sql_types`` to expected values."""

    def assert_expression(
        expression: Callable[..., Column], sql_types: str, cases: dict
    ) -> None:
        fields = {
            f"argument_{index}": sql_type
            for index, sql_type in enumerate(sql_types.split())
        }
        rows = [
            (index, *(args if isinstance(args, tuple) else [args]))
            for index, args in enumerate(cases)
        ]
        df = spark.createDataFrame(
            rows, ", ".join(map(" ".join, [("at", "int"), *fields.items()]))
        )
        actual = [
            value
            for _, value in collect_sorted_rows(
                df.select("at", expression(*map(col, fields))).coalesce(1)
            )
        ]
        assert dict(zip(cases, actual)) == cases

    return assert_expression


def test_rounds_half_up_from_shortest_decimal_representation(check):
    check(
        numbers.rounded,
        "double",
        {1.005: 1.01, 2.675: 2.68, -0.125: -0.13, 0.004: 0.0, None: None},
    )


def test_percent_is_zero_for_zero_or_null_denominator(check):
    check(
        numbers.percent,
        "long long",
        {(1, 3): 33.33, (2, 3): 66.67, (1, 0): 0.0, (1, None): 0.0, (None, 4): None},
    )


def test_flight_date_requires_exact_format_and_valid_date(check):
    malformed = [
        None,
        "",
        "2023-02-29",
        "2024-1-1",
        "2024-01-01 ",
        "2024-01-01\n",
        "01/02/2024",
        "0000-01-01",
        "2024",
    ]
    check(
        calendar.flight_date,
        "string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(malformed),
    )


def test_event_times_without_time_zone_default_to_utc(spark, check):
    noon_utc = [
        "2025-01-02T12:00:00",
        "2025-01-02 12:00:00",
        "2025-01-02T12:00:00Z",
        "2025-01-02T17:30:00+05:30",
    ]
    malformed = [
        None,
        "",
        "now",
        "12:00:00",
        "2025-02-30T12:00:00",
        "9999-12-31T23:59:59-05:00",
    ]
    cases = dict.fromkeys(noon_utc, datetime(2025, 1, 2, 12)) | dict.fromkeys(malformed)
    cases["1970-01-01T00:00:00.25"] = datetime(1970, 1, 1, microsecond=250_000)
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        check(calendar.event_instant, "string", cases)


def test_seasons_start_in_december(check):
    seasons = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Fall"] * 3 + ["Winter"]
    )
    check(calendar.season, "int", dict(enumerate(seasons, 1)) | {None: None})


def test_weekend_is_saturday_and_sunday(check):
    friday_to_monday = {date(2024, 3, day): day in (2, 3) for day in range(1, 5)}
    check(calendar.is_weekend, "date", friday_to_monday | {None: False})


def test_parses_hhmm_time_strings(check):
    malformed = dict.fromkeys(
        [None, "", "06:05", "0875", "2401", "9999", "+605", " 605", "00605"]
    )
    check(
        calendar.minute_of_day,
        "string",
        {"0605": 365, "605": 365, "5": 5, "2400": 1440} | malformed,
    )
    check(
        calendar.hour_of_day, "string", {"605": 6, "2359": 23, "2400": 0, "0875": None}
    )


def test_delay_threshold_is_fifteen_minutes(check):
    check(flights.is_delayed, "double", {14.99: False, 15.0: True, None: False})


def test_delay_categories(check):
    categories = {
        None: "Unknown",
        14.9: "OnTime",
        15.0: "Minor",
        59.9: "Minor",
        60.0: "Major",
        180.0: "Severe",
    }
    flag_cases = {
        (1.0, None): "Cancelled",
        (1.0, 200.0): "Cancelled",
        (None, 0.0): "OnTime",
        (2.0, 179.9): "Major",
    }
    check(
        flights.delay_category,
        "double double",
        {(0.0, delay): category for delay, category in categories.items()} | flag_cases,
    )


def test_primary_cause_is_largest_with_ties_broken_by_column_order(check):
    cases = {
        (None, None, None, None, None): "None",
        (0, 0, 0, 0, 0): "None",
        (-5, None, -1, -1, -1): "None",
        (-5, -2, -1, -1, -3): "NAS",
        (9, 9, 9, 9, 9): "Carrier",
        (1, 9, 9, None, 0): "Weather",
        (None, None, None, 1, None): "Security",
        (1, 2, 3, 4, 5): "LateAircraft",
    }
    check(
        lambda *minutes: flights.primary_cause(dict(zip(CAUSE_COLUMNS, minutes))),
        "int " * 5,
        cases,
    )


def test_csv_fields_respect_quotes(check):
    check(
        text.csv_field_count,
        "string",
        {"": 1, "a,b,": 3, '"a,b",c': 2, '"say ""x,y""",': 2, "x" * 100_000: 1},
    )
    check(text.csv_header_names, "string", {'\ufeff"A ""b""", C,': ['a "b"', " c", ""]})
