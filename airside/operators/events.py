"""Parse topic records into typed status events, for both batch and streaming DataFrames."""

from collections.abc import Callable
from datetime import timedelta
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    struct,
    substring_index,
    transform,
    try_parse_json,
    when,
)

from airside.functions.calendar import event_instant, seconds_between
from airside.functions.text import is_blank
from airside.operators.skew import unique_column_name
from airside.schema import (
    EVENT_SCHEMA,
    EVENT_FIELDS,
    EVENT_FLIGHT_KEY,
    TOPIC_POSITION_COLUMNS,
    TEXT,
    columns,
)

# Maximum difference between event time and broker time, in either direction, that event-time jobs accept.
TIME_TOLERANCE = timedelta(minutes=10)

_PARSED_EVENT_SCHEMA = columns(EVENT_SCHEMA, reason=TEXT)
_TEXT_FIELDS = (*EVENT_FLIGHT_KEY, "status")
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# The usual producer format: all seven fields in order, no quotes inside strings and a timestamp without a time zone.
_FAST_PATH_VALUE_PATTERNS = {
    "delay_minutes": r"(?:0|[1-9]\d{0,8})",
    "event_time": r'"[1-9]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d"',
}
_FAST_PATH_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\u\p{XDigit}{4})*+"'
_FAST_PATH_MESSAGE_PATTERN = ", ?".join(
    f'"{name}": ?{_FAST_PATH_VALUE_PATTERNS.get(name, _FAST_PATH_STRING_PATTERN)}'
    for name in EVENT_FIELDS
)

# Sentinel for text that the parser inserts into a payload. It is random per application, so producers can't forge it.
_NUMBER_MARKER = f"m{token_hex(8)}"

# Match a JSON number that parsing would reformat, and everything up to the next such number outside a string.
_INEXACT_NUMBER = (
    r"(?=-0|-?\d++[.eE])-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
)
_UP_TO_NUMBER = rf'\G(?:"(?:[^"\\]++|\\.)*+"|[^":,\[]++|[:,\[](?!\s*+{_INEXACT_NUMBER}))*+[:,\[]\s*+'


def parse_events(records: DataFrame) -> DataFrame:
    """Add the seven event fields to each record, plus a ``reason`` that is null unless the record is malformed.

    The reason is ``not_json_object`` (all fields are null) or ``bad_delay`` (the delay is not a 32-bit JSON
    integer; only that field is null). Blank payloads, missing fields and unparseable timestamps are not malformed.
    """
    payload = col("payload")

    def parse_payload(json: Column) -> Column:
        return coalesce(
            _parse_json_object(
                json,
                "int",
                lambda message: _build_event_struct(
                    **_fields(message), delay_minutes=message.delay_minutes
                ),
            ),
            # Only the few payloads that fail are parsed again, this time accepting any value for the delay.
            _parse_json_object(
                json,
                "string",
                lambda message: _build_event_struct(
                    **_fields(message), reason=lit("bad_delay")
                ),
            ),
            _build_event_struct(reason=when(~is_blank(payload), "not_json_object")),
        )

    is_fast_path = payload.rlike(rf"^\{{{_FAST_PATH_MESSAGE_PATTERN}\}}\z")
    parsed_col = unique_column_name(records, "parsed")
    slow_path_result = when(
        ~is_fast_path, transform(array(_quote_inexact_numbers(payload)), parse_payload)
    )
    fields = {
        name: when(isnull(parsed_col), fast_path_value).otherwise(col(parsed_col)[name])
        for name, fast_path_value in _extract_fast_path_fields(payload).items()
    }
    # The generator blocks predicate pushdown, so downstream filters don't make Spark parse a payload again.
    return (
        records.withColumn(parsed_col, explode_outer(slow_path_result))
        .withColumns(fields | {"reason": col(parsed_col)["reason"]})
        .drop(parsed_col)
    )


def is_malformed() -> Column:
    """Check whether a parsed record is malformed and should be quarantined."""
    return col("reason").isNotNull()


def live_events(records: DataFrame) -> DataFrame:
    """Return the topic position, broker time and seven event fields of each well-formed record."""
    return (
        parse_events(records)
        .filter(~is_malformed())
        .select(*TOPIC_POSITION_COLUMNS, "broker_time", *EVENT_FIELDS)
    )


def is_within_time_tolerance() -> Column:
    """Check whether the event time is within `TIME_TOLERANCE` of the broker time. False for a null event time."""
    lag_seconds = seconds_between(col("event_time"), col("broker_time"))
    return coalesce(F.abs(lag_seconds) <= TIME_TOLERANCE.total_seconds(), lit(False))


def _extract_fast_path_fields(payload: Column) -> dict[str, Column]:
    """Extract a fast-path message's fields by splitting on quotes. A query only evaluates the fields it reads."""

    def token_after_quote(count: int) -> Column:
        return substring_index(substring_index(payload, '"', count + 1), '"', -1)

    def unescape(text: Column) -> Column:
        decoded = try_parse_json(concat(lit('"'), text, lit('"'))).cast("string")
        return when(text.contains("\\"), decoded).otherwise(text)

    text_fields = {
        name: unescape(token_after_quote(4 * index + 3))
        for index, name in enumerate(_TEXT_FIELDS)
    }
    delay, time = (
        substring_index(substring_index(payload, '"', -count), '"', 1)
        for count in (5, 2)
    )
    return text_fields | {
        "delay_minutes": btrim(delay, lit(": ,")).try_cast("int"),
        "event_time": concat(time, lit("Z")).try_cast("timestamp"),
    }


def _parse_json_object(
    payload: Column, delay_type: str, convert: Callable[[Column], Column]
) -> Column:
    """Parse the payload as a JSON object and apply ``convert`` to it.

    The result is null if the payload isn't exactly one object or its delay doesn't match ``delay_type``. Because
    `from_json` ignores text after the first object, the payload is wrapped in an array in which a sentinel object
    must directly follow it.
    """

    def is_single_object(result: Column) -> Column:
        message = get(result[_NUMBER_MARKER], 0)
        sentinel = get(result[_NUMBER_MARKER], 1)
        return (
            result.error.isNull()
            & message.isNotNull()
            & (sentinel.status == _NUMBER_MARKER)
        )

    fields_ddl = ", ".join(
        f"{name}: {delay_type if name == 'delay_minutes' else 'string'}"
        for name in EVENT_FIELDS
    )
    envelope = concat(
        lit(f'{{"{_NUMBER_MARKER}": ['),
        payload,
        lit(f', {{"status": "{_NUMBER_MARKER}"}}]}}'),
    )
    parsed = from_json(
        envelope,
        f"{_NUMBER_MARKER} array<struct<{fields_ddl}>>, error string",
        _STRICT_JSON,
    )
    valid_results = F.filter(array(parsed), is_single_object)
    return get(
        transform(valid_results, lambda result: convert(result[_NUMBER_MARKER][0])), 0
    )


def _quote_inexact_numbers(payload: Column) -> Column:
    """Wrap numbers like ``1.50`` in quotes and markers, because `from_json` would reformat them in a string field."""
    quoted = regexp_replace(
        payload,
        f"({_UP_TO_NUMBER})({_INEXACT_NUMBER})",
        f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"',
    )
    return when(payload.rlike(rf"[:,\[]\s*+{_INEXACT_NUMBER}"), quoted).otherwise(
        payload
    )


def _fields(message: Column) -> dict[str, Column]:
    """Extract all fields except the delay from a parsed message."""

    def strip_number_markers(text: Column) -> Column:
        return when(
            text.contains(_NUMBER_MARKER),
            regexp_replace(text, f'"?{_NUMBER_MARKER}"?', ""),
        ).otherwise(text)

    text_fields = {name: strip_number_markers(message[name]) for name in _TEXT_FIELDS}
    return text_fields | {"event_time": event_instant(message.event_time)}


def _build_event_struct(**known: Column) -> Column:
    """Build a parsed event struct, filling omitted fields with null."""
    return struct(*[lit(known.get(name)) for name in _PARSED_EVENT_SCHEMA.names]).cast(
        _PARSED_EVENT_SCHEMA
    )
