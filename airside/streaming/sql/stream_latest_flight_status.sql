-- The latest event of every flight.
SELECT flight_id, airline, origin, destination, status, delay_minutes, event_time, topic_partition, topic_offset
FROM live
WHERE flight_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flight_id, airline, origin, destination
    ORDER BY event_time DESC, broker_time DESC, topic_partition DESC, topic_offset DESC
) = 1
