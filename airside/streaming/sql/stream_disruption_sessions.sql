-- Each origin's runs of delay and cancellation messages at most thirty minutes apart.
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY origin ORDER BY event_time) + INTERVAL 30 MINUTE AS opens
    FROM timely
    WHERE origin IS NOT NULL AND status IN ('DELAYED', 'CANCELLED')
), sessions AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY origin ORDER BY event_time) AS session FROM marked
)
SELECT
    origin, min(event_time) AS first_event, max(event_time) AS last_event,
    count(*) AS events,
    count(*) FILTER (status = 'CANCELLED') AS cancelled_events,
    max(delay_minutes) AS max_delay_minutes
FROM sessions
GROUP BY origin, session
