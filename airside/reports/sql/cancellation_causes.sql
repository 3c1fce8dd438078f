-- Each airline's monthly cancellations by code.
SELECT
    reporting_airline, year, month, cancellationcode,
    count(*) FILTER (cancelled = 1) AS cancelled_flights,
    cancelled_flights / nullif(sum(cancelled_flights) OVER airline_month, 0) AS share_of_cancellations,
    cancelled_flights / sum(count(*)) OVER airline_month AS share_of_flights
FROM enriched
GROUP BY reporting_airline, year, month, cancellationcode
WINDOW airline_month AS (PARTITION BY reporting_airline, year, month)
QUALIFY cancelled_flights > 0
