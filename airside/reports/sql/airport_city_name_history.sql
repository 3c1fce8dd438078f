-- The periods in which each airport went by one city name.
WITH sightings AS (
    SELECT origin AS airport_code, origincityname AS city_name, flightdateparsed AS day FROM enriched
    UNION ALL
    SELECT dest, destcityname, flightdateparsed FROM enriched
), daily AS (
    SELECT airport_code, day, city_name
    FROM sightings
    WHERE city_name <> '' AND day IS NOT NULL
    GROUP BY airport_code, day, city_name
    QUALIFY row_number() OVER (PARTITION BY airport_code, day ORDER BY count(*) DESC, city_name) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY airport_code ORDER BY day)
        - row_number() OVER (PARTITION BY airport_code, city_name ORDER BY day) AS run
    FROM daily
)
SELECT
    airport_code,
    min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY airport_code ORDER BY min(day)) AS valid_to,
    city_name,
    count(*) AS sighted_days
FROM runs
GROUP BY airport_code, city_name, run
