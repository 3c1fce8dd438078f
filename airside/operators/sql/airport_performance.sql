-- Each airport's departures and arrivals side by side.
WITH departures AS (
    SELECT
        origin AS airportcode,
        count(*) AS dep_total_flights,
        count(*) FILTER (isdelayed) AS dep_delayed_flights,
        count(*) FILTER (cancelled = 1) AS dep_cancelled_flights,
        round((avg(depdelayminutes))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_dep_delay_min
    FROM enriched
    GROUP BY origin
), arrivals AS (
    SELECT
        dest AS airportcode,
        count(*) AS arr_total_flights,
        count(*) FILTER (isdelayed) AS arr_delayed_flights,
        round((avg(arrdelayminutes))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_arr_delay_min
    FROM enriched
    GROUP BY dest
)
SELECT
    *,
    coalesce(dep_total_flights, 0) + coalesce(arr_total_flights, 0) AS total_flights,
    coalesce(dep_delayed_flights, 0) + coalesce(arr_delayed_flights, 0) AS total_delayed_flights,
    round((total_delayed_flights / total_flights * 100)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS overall_delay_rate_pct
FROM departures FULL JOIN arrivals USING (airportcode)
