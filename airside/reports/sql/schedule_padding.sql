-- The slack in each route's schedule, and how often it rescues a late departure.
SELECT
    reporting_airline, origin, dest,
    count(*) AS flights,
    avg(crselapsedtime) AS avg_scheduled_min,
    median(crselapsedtime - actualelapsedtime) AS median_padding_min,
    count(*) FILTER (actualelapsedtime > crselapsedtime) AS overrun_flights,
    count(arrdelayminutes) FILTER (depdelayminutes >= 15) AS late_departures,
    avg((arrdelayminutes < 15)::INTEGER) FILTER (depdelayminutes >= 15) AS recovery_rate
FROM cleaned
WHERE crselapsedtime > 0 AND actualelapsedtime > 0
GROUP BY ALL
