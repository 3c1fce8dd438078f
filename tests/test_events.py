"""Test status message parsing. The malformed payloads are synthetic."""

import pytest

from airside.operators.events import is_within_time_tolerance, live_events, parse_events
from airside.schema import EVENT_FIELDS, TOPIC_RECORD_SCHEMA
from airside.sources.topic import KafkaTopic, from_kafka_rows
from tests.builders import NOON, make_event, make_df, make_message, make_record
from tests.comparison import collect_sorted_rows


@pytest.fixture
def parsed(spark):
    """Provide a function that parses each payload into a dict of its non-null columns."""

    def parse_payloads(*payloads: str | None) -> list[dict]:
        records_df = make_df(
            spark,
            "flight_events",
            [make_record(*indexed_payload) for indexed_payload in enumerate(payloads)],
        )
        columns = (*EVENT_FIELDS, "reason")
        rows = collect_sorted_rows(
            parse_events(records_df).select("topic_offset", *columns)
        )
        return [
            {
                column: value
                for column, value in zip(columns, row[1:])
                if value is not None
            }
            for row in rows
        ]

    return parse_payloads


def test_parses_all_seven_event_fields(parsed):
    expected = dict(
        zip(
            EVENT_FIELDS, ("FL1", 'Aérea "Z" ', "AAA", "BBB", "ON_TIME", -(2**31), NOON)
        )
    )
    assert parsed(
        make_message(
            airline='Aérea "Z" ', delay_minutes=-(2**31), gate={"status": "open"}
        )
    ) == [expected]


def test_messages_parse_identically_with_leading_whitespace(parsed):
    timestamps = [
        "2025-02-30T12:00:00",
        "2025-01-02T24:00:00",
        "0000-01-01T00:00:00",
        "9999-12-31T23:59:59",
    ]
    payloads = [make_message(event_time=ts) for ts in timestamps] + [
        make_message(delay_minutes=10**9 - 1, status="")
    ]
    payloads += [
        make_message().replace("Zed Air", name)
        for name in ("Aérea \U0001d49c", "a\tb", "a\\\\", "{[:,]}")
    ]
    escapes = [
        "A%00e9",
        "%0022%005c",
        "%d835%dc9c",
        "%d835 alone",
        "%0000",
        "%00e",
        "%00zz",
        "\\%0041",
    ]
    payloads += [
        make_message(airline=name, origin="null").replace("%", "\\u")
        for name in escapes
    ]
    payloads += [
        make_message().replace(": 0", ": 007"),
        make_message().replace(": ", ":").replace(", ", ","),
    ]
    assert parsed(*payloads) == parsed(*[f" {payload}" for payload in payloads])


def test_blank_and_incomplete_messages_are_not_malformed(parsed):
    payloads = [
        None,
        "",
        " \n",
        "{}",
        ' {"FLIGHT_ID": "FL1"} ',
        '{"delay_minutes": null}',
        '{"event_time": "soon"}',
    ]
    assert parsed(*payloads) == [{}] * len(payloads)


def test_payload_must_be_a_single_json_object(parsed):
    non_objects = ["text", "null", "17", '"quoted"', "[]", f"[{make_message()}]"]
    invalid_json = [
        make_message()[:-1],
        make_message() + " trailing",
        make_message() * 2,
        "{},{}",
        "{'status': 'x'}",
        '{"a": NaN}',
    ]
    assert parsed(*non_objects, *invalid_json) == [{"reason": "not_json_object"}] * 12


def test_invalid_delay_nulls_only_that_field(parsed):
    delays = [
        '"15"',
        '""',
        "1.5",
        "15.0",
        "1e1",
        "true",
        "2147483648",
        "[15]",
        '{"minutes": 15}',
    ]
    payloads = [
        f'{{"origin": "AAA", "delay_minutes": {delay}, "status": "DELAYED"}}'
        for delay in delays
    ]
    assert parsed(*payloads) == [
        {"origin": "AAA", "status": "DELAYED", "reason": "bad_delay"}
    ] * len(delays)


def test_non_string_values_in_string_fields_are_returned_as_json(parsed):
    payload = (
        '{"flight_id": 17, "airline": {"name":"Z"}, "origin": [1,2], "status": true}'
    )
    assert parsed(payload) == [
        {
            "flight_id": "17",
            "airline": '{"name":"Z"}',
            "origin": "[1,2]",
            "status": "true",
        }
    ]


def test_numeric_literals_in_string_fields_are_preserved_verbatim(parsed):
    values = [
        "1.50",
        "1e2",
        "-0",
        "0.12345678901234567890123",
        "-1E+02",
        '[1.0,{"a":2.50}]',
    ]
    payloads = [
        f'{{"airline": "a: 1.50, \\": 2.0}}", "flight_id": {value} }}'
        for value in values
    ]
    assert parsed(*payloads) == [
        {"airline": 'a: 1.50, ": 2.0}', "flight_id": value} for value in values
    ]
    invalid_json = ['{"a": 01.5}', '{"a": 1.}', '{"a": 1.5.0}', '{"a": 1, 1.5: 2}']
    assert parsed(*invalid_json) == [{"reason": "not_json_object"}] * len(invalid_json)


def test_json_injection_cannot_escape_parser_wrapper(parsed):
    suffixes = [
        '], "x": [1',
        '], "read_to_end": true} garbage',
        ', {"status": "x"}]} garbage',
        '], "error": [{}',
        "]}",
    ]
    assert (
        parsed(*[f'{{"flight_id":"X"}}{suffix}' for suffix in suffixes])
        == [{"reason": "not_json_object"}] * 5
    )


def test_time_tolerance_is_plus_or_minus_ten_minutes(spark):
    records = [
        make_event(offset, 0, lag)
        for offset, lag in enumerate((0, 10, -10, 10.001, -10.001))
    ]
    events_df = live_events(
        make_df(spark, "flight_events", [*records, make_event(5, 0, event_time=None)])
    )
    assert collect_sorted_rows(
        events_df.select("topic_offset", is_within_time_tolerance())
    ) == list(enumerate([True] * 3 + [False] * 3))


def test_converts_kafka_rows_to_topic_records(spark):
    kafka_df = spark.sql(
        "SELECT encode('é', 'UTF-8'), 3, 9L, TIMESTAMP '2025-01-02 12:00'"
    )
    records_df = from_kafka_rows(
        kafka_df.toDF("value", "partition", "offset", "timestamp")
    )
    assert records_df.schema.simpleString() == TOPIC_RECORD_SCHEMA.simpleString()
    assert collect_sorted_rows(records_df) == [(3, 9, NOON, "é")]


def test_starting_offsets_default_to_earliest_and_can_be_overridden():
    expected_defaults = {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "status",
        "startingOffsets": "earliest",
    }
    assert (
        KafkaTopic("broker:9092", "status").options().items()
        >= expected_defaults.items()
    )
    assert (
        KafkaTopic("broker:9092", "status", {"startingOffsets": "latest"}).options()[
            "startingOffsets"
        ]
        == "latest"
    )
