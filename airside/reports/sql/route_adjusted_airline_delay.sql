-- Each airline's delay against that of the others on the same route in the same year.
WITH used AS (
    SELECT * FROM enriched WHERE year IS NOT NULL AND reporting_airline IS NOT NULL AND arrdelayminutes IS NOT NULL
), compared AS (
    SELECT reporting_airline, arrdelayminutes, (
        SELECT avg(peer.arrdelayminutes)
        FROM used peer
        WHERE peer.origin = own.origin AND peer.dest = own.dest AND peer.year = own.year
            AND peer.reporting_airline <> own.reporting_airline
    ) AS benchmark
    FROM used own
)
SELECT
    reporting_airline,
    count(*) AS flights,
    count(benchmark) AS compared_flights,
    avg(arrdelayminutes) FILTER (benchmark IS NOT NULL) AS own_avg_delay,
    avg(benchmark) AS peer_avg_delay
FROM compared
GROUP BY reporting_airline
