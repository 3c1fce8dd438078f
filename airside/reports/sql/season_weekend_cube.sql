-- Delay figures for all subtotals of airline, season and weekend.
SELECT
    grouping(reporting_airline, season, isweekend)::INTEGER AS rolled_up,
    reporting_airline, season, isweekend,
    count(*) AS flights,
    count(*) FILTER (isdelayed) AS delayed_flights,
    count(*) FILTER (cancelled = 1) AS cancelled_flights,
    count(DISTINCT (origin, dest)) AS routes,
    avg(arrdelayminutes) AS avg_arr_delay_min
FROM enriched
GROUP BY CUBE (reporting_airline, season, isweekend)
HAVING count(*) > 0
