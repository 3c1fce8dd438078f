-- Flights more than six median absolute deviations from their route's median air time.
WITH centred AS (
    SELECT *, median(airtime) OVER route AS route_median
    FROM cleaned
    WHERE airtime IS NOT NULL
    WINDOW route AS (PARTITION BY origin, dest)
    QUALIFY count(*) OVER route >= 10
), spread AS (
    SELECT *, median(abs(airtime - route_median)) OVER (PARTITION BY origin, dest) AS route_mad FROM centred
)
SELECT
    flightdate, reporting_airline, flight_number_reporting_airline, origin, dest, crsdeptime,
    airtime, route_median, route_mad, (airtime - route_median) / greatest(route_mad, 1) AS score
FROM spread
WHERE abs(score) > 6
