-- The archive by day, for days small enough to fit one file each.
SELECT
    event_time::DATE AS event_date,
    count(*) AS events,
    count(DISTINCT flight_id) AS flight_ids,
    min(event_time) AS first_event,
    max(event_time) AS last_event,
    1::BIGINT AS files
FROM live
GROUP BY event_date
