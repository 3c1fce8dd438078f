-- The events whose status differs from their flight's event before.
SELECT
    topic_partition, topic_offset, flight_id, airline, origin, destination, event_time,
    lag(status) OVER flight AS old_status,
    status AS new_status,
    lag(event_time) OVER flight AS previous_event_time
FROM timely
WHERE flight_id IS NOT NULL AND status IS NOT NULL
WINDOW flight AS (
    PARTITION BY flight_id, airline, origin, destination ORDER BY event_time, broker_time, topic_partition, topic_offset
)
QUALIFY old_status <> new_status AND previous_event_time >= event_time - INTERVAL 6 HOUR
