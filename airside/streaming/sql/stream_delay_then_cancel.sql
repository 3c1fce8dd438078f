-- Each cancellation paired with the delay messages of the three hours before it.
SELECT
    c.topic_partition, c.topic_offset, flight_id, c.event_time AS cancelled_at,
    count(*) AS warnings,
    min(d.event_time) AS first_warning,
    max(d.delay_minutes) AS max_delay_minutes
FROM timely c
JOIN timely d USING (flight_id, airline, origin, destination)
WHERE c.status = 'CANCELLED' AND d.status = 'DELAYED'
    AND d.event_time BETWEEN c.event_time - INTERVAL 3 HOUR AND c.event_time
GROUP BY ALL
