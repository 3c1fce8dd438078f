-- Each route's traffic against the year before.
WITH yearly AS (
    SELECT origin, dest, year, count(*) AS now FROM enriched WHERE year IS NOT NULL GROUP BY ALL
)
SELECT
    origin, dest, year,
    coalesce(now, 0) AS flights,
    coalesce(before, 0) AS previous_flights,
    CASE WHEN before IS NULL THEN 'opened' WHEN now IS NULL THEN 'closed' ELSE 'continued' END AS route_state,
    (flights - before) / before AS growth
FROM yearly
FULL JOIN (SELECT origin, dest, year + 1 AS year, now AS before FROM yearly) USING (origin, dest, year)
WHERE year > (SELECT min(year) FROM yearly) AND year <= (SELECT max(year) FROM yearly)
