-- Volume, delays and cancellations per month.
SELECT
    year, month, season,
    count(*) AS total_flights,
    count(*) FILTER (isdelayed) AS total_delayed,
    count(*) FILTER (cancelled = 1) AS total_cancelled,
    round((avg(arrdelayminutes))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_arr_delay_min,
    round((avg(depdelayminutes))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_dep_delay_min,
    round((total_delayed / total_flights * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS delay_rate_pct
FROM enriched
GROUP BY year, month, season
