-- Each airline's timely events in five-minute windows.
SELECT
    time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, airline,
    count(*) AS events,
    count(*) FILTER (status = 'DELAYED') AS delayed_events,
    count(*) FILTER (status = 'CANCELLED') AS cancelled_events,
    avg(delay_minutes) AS avg_delay_minutes
FROM timely
GROUP BY ALL
