-- The ten busiest routes of every hour that starts on a quarter.
WITH windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start, *
    FROM timely
    WHERE origin IS NOT NULL AND destination IS NOT NULL
)
SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, origin, destination)::INTEGER AS route_rank,
    origin, destination, count(*) AS events
FROM windowed
GROUP BY window_start, origin, destination
QUALIFY route_rank <= 10
