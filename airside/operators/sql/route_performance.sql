-- Traffic, delays and distance per route.
SELECT
    routeid, origin, origincityname, dest, destcityname,
    count(*) AS total_flights,
    count(*) FILTER (isdelayed) AS delayed_flights,
    round((avg(arrdelayminutes))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_arr_delay_min,
    round((avg(depdelayminutes))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_dep_delay_min,
    round((avg(distance))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS avg_distance_miles
FROM enriched
GROUP BY ALL
