-- Each airline's daily performance from its loaded flights, or on days without any from its live events.
WITH past AS (
    SELECT
        coalesce(airline_name, reporting_airline) AS airline, flightdateparsed AS flight_date, 'history' AS basis,
        arrdelayminutes AS delay, cancelled = 1 AS is_cancelled
    FROM enriched LEFT JOIN airlines ON airline_code = reporting_airline
    WHERE flightdateparsed IS NOT NULL
), recent AS (
    SELECT
        airline, event_time::DATE AS flight_date, 'live' AS basis,
        CASE WHEN status IS DISTINCT FROM 'CANCELLED' THEN delay_minutes END AS delay,
        status = 'CANCELLED' AS is_cancelled
    FROM live
    WHERE flight_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY flight_id, airline, origin, destination, flight_date
        ORDER BY event_time DESC, broker_time DESC, topic_partition DESC, topic_offset DESC
    ) = 1
)
SELECT
    airline, flight_date, basis, count(*) AS flights, count(*) FILTER (delay >= 15) AS delayed_flights,
    count(*) FILTER (is_cancelled) AS cancelled_flights, avg(delay) AS avg_delay_minutes
FROM (
    FROM past
    UNION ALL
    FROM recent ANTI JOIN past
        ON recent.airline IS NOT DISTINCT FROM past.airline AND recent.flight_date = past.flight_date
)
GROUP BY airline, flight_date, basis
