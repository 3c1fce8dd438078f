-- Each route's reported distances against the great circle between its airports.
WITH measured AS (
    SELECT
        origin, dest, distance,
        sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2
            AS haversine
    FROM cleaned
    JOIN airports a ON a.airport_code = origin
    JOIN airports b ON b.airport_code = dest
)
SELECT
    origin, dest, great_circle_miles,
    min(distance) AS min_reported_miles,
    max(distance) AS max_reported_miles,
    count(*) AS flights,
    count(*) FILTER (abs(distance - great_circle_miles) > 10) AS mismatched_flights
FROM (SELECT *, 2 * 3958.8 * asin(sqrt(least(greatest(haversine, 0), 1))) AS great_circle_miles FROM measured)
WHERE distance IS NOT NULL AND haversine IS NOT NULL
GROUP BY origin, dest, great_circle_miles
