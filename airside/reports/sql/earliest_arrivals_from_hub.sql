-- The earliest arrival at each airport from the main hub, over all itineraries of a day.
WITH RECURSIVE flights AS MATERIALIZED (
    SELECT flightdateparsed AS flight_date, origin, dest, sched_dep, sched_arr
    FROM timeline
    WHERE NOT is_cancelled AND sched_arr IS NOT NULL
), hub AS (
    SELECT origin FROM flights GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
), itineraries AS (
    SELECT flight_date, dest, sched_arr, 1 AS legs FROM flights SEMI JOIN hub USING (origin)
    UNION
    SELECT f.flight_date, f.dest, f.sched_arr, i.legs + 1
    FROM itineraries i
    JOIN flights f
        ON f.flight_date = i.flight_date AND f.origin = i.dest AND f.sched_dep >= i.sched_arr + INTERVAL 45 MINUTE
)
SELECT flight_date, dest AS airport_code, sched_arr AS earliest_arrival, legs
FROM itineraries
WHERE dest <> (SELECT origin FROM hub)
QUALIFY row_number() OVER (PARTITION BY flight_date, dest ORDER BY sched_arr, legs) = 1
