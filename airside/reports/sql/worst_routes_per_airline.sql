-- The five routes on which each airline is most often late.
WITH routes AS (
    SELECT
        reporting_airline, origin, dest,
        count(*) AS flights,
        count(*) FILTER (isdelayed) / count(*) AS delay_rate,
        avg(arrdelayminutes) AS avg_arr_delay_min
    FROM enriched
    WHERE reporting_airline IS NOT NULL AND arrdelayminutes IS NOT NULL
    GROUP BY ALL
    HAVING flights >= 10
)
SELECT
    reporting_airline,
    row_number() OVER (PARTITION BY reporting_airline ORDER BY delay_rate DESC, flights DESC, origin, dest)::INTEGER
        AS route_rank,
    origin, dest, flights, delay_rate, avg_arr_delay_min
FROM routes
QUALIFY route_rank <= 5
