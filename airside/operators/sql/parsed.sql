-- Every topic record with its seven fields, and the reason why it is malformed. Times are in UTC.
WITH objects AS (
    SELECT
        * REPLACE (make_timestamp(epoch_us(broker_time)) AS broker_time),
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS message
    FROM flight_events
), texts AS (
    SELECT *, message ->> 'event_time' AS time_text, json_type(message, '$.delay_minutes') AS delay_type FROM objects
)
SELECT
    topic_partition, topic_offset, broker_time, payload,
    message ->> 'flight_id' AS flight_id,
    message ->> 'airline' AS airline,
    message ->> 'origin' AS origin,
    message ->> 'destination' AS destination,
    message ->> 'status' AS status,
    CASE WHEN delay_type IN ('BIGINT', 'UBIGINT') THEN try_cast(message ->> 'delay_minutes' AS INTEGER) END
        AS delay_minutes,
    make_timestamp(epoch_us(try_cast(CASE
        WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?' THEN time_text || 'Z'
        WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)' THEN time_text
    END AS TIMESTAMPTZ))) AS event_time,
    CASE
        WHEN message IS NULL AND regexp_matches(payload, '\S') THEN 'not_json_object'
        WHEN delay_type <> 'NULL' AND delay_minutes IS NULL THEN 'bad_delay'
    END AS reason
FROM texts
