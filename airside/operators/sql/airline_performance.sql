-- Flights, delays and cancellations per airline. Rounding is half up from the shortest decimal form.
SELECT
    reporting_airline,
    count(*) AS total_flights,
    count(*) FILTER (isdelayed) AS delayed_flights,
    count(*) FILTER (cancelled = 1) AS cancelled_flights,
    round((avg(arrdelayminutes))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_arr_delay_min,
    round((avg(depdelayminutes))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_dep_delay_min,
    round((delayed_flights / total_flights * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS delay_rate_pct,
    round((cancelled_flights / total_flights * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS cancellation_rate_pct
FROM enriched
GROUP BY reporting_airline
