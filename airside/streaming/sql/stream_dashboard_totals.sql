-- Events and their mean delay per airline, route and status.
SELECT 'airline' AS chart, airline, NULL AS origin, NULL AS destination, NULL AS status,
    count(*) AS events, avg(delay_minutes) AS avg_delay_minutes
FROM live GROUP BY airline
UNION ALL
SELECT 'route', NULL, origin, destination, NULL, count(*), avg(delay_minutes)
FROM live WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY origin, destination
UNION ALL
SELECT 'status', NULL, NULL, NULL, status, count(*), avg(delay_minutes)
FROM live GROUP BY status
