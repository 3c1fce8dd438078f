-- Each airport's delay rate over the trailing four weeks.
WITH daily AS (
    SELECT origin, flightdateparsed AS flight_date, count(*) AS flights, count(*) FILTER (isdelayed) AS delayed_flights
    FROM enriched
    WHERE flightdateparsed IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.*,
    sum(past.flights)::BIGINT AS flights_28d,
    sum(past.delayed_flights)::BIGINT AS delayed_28d,
    sum(past.delayed_flights) / sum(past.flights) AS delay_rate_28d
FROM daily today
JOIN daily past ON past.origin = today.origin AND past.flight_date BETWEEN today.flight_date - 27 AND today.flight_date
GROUP BY ALL
