-- The monthly summary of the flights after all revisions.
SELECT
    year, month,
    CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
        WHEN month IN (6, 7, 8) THEN 'Summer' WHEN month IN (9, 10, 11) THEN 'Fall' END AS season,
    count(*) AS total_flights,
    count(*) FILTER (arrdelayminutes >= 15) AS total_delayed,
    count(*) FILTER (cancelled = 1) AS total_cancelled,
    round((avg(arrdelayminutes))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_arr_delay_min,
    round((avg(depdelayminutes))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_dep_delay_min,
    round((total_delayed / total_flights * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS delay_rate_pct
FROM (SELECT *, year(day)::INTEGER AS year, month(day)::INTEGER AS month FROM merged)
GROUP BY year, month
