-- Each airport's traffic, destinations and reach with one stop.
WITH flights AS (
    SELECT * FROM cleaned WHERE origin <> dest
), routes AS (
    SELECT DISTINCT origin, dest FROM flights
), within_one_stop AS (
    SELECT * FROM routes
    UNION
    SELECT a.origin, b.dest FROM routes a JOIN routes b ON a.dest = b.origin AND a.origin <> b.dest
), traffic AS (
    SELECT
        airport_code,
        count(*) FILTER (airport_code = origin) AS departures,
        count(*) FILTER (airport_code = dest) AS arrivals,
        count(DISTINCT reporting_airline) AS airline_count
    FROM (SELECT *, unnest([origin, dest]) AS airport_code FROM flights)
    GROUP BY airport_code
)
SELECT
    airport_code, airport_name, latitude, longitude, departures, arrivals, airline_count,
    (SELECT count(*) FROM routes WHERE origin = traffic.airport_code) AS destinations,
    (SELECT count(*) FROM within_one_stop WHERE origin = traffic.airport_code) AS one_stop_reach
FROM traffic LEFT JOIN airports USING (airport_code)
