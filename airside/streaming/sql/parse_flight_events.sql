-- Every status message as a typed row.
SELECT
    topic_partition, topic_offset, flight_id, airline, origin, destination, status, delay_minutes, event_time,
    reason IS NOT NULL AS malformed
FROM parsed
