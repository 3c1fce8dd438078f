-- The runs of days on which at least half of an airport's departures were disrupted.
WITH bad_days AS (
    SELECT
        origin, flightdateparsed AS day,
        count(*) AS flights,
        count(*) FILTER (isdelayed OR cancelled = 1) AS disrupted,
        count(*) FILTER (cancelled = 1) AS cancellations,
        sum(coalesce(weatherdelay, 0)) AS weather
    FROM enriched
    WHERE flightdateparsed IS NOT NULL
    GROUP BY ALL
    HAVING flights >= 3 AND disrupted >= flights / 2
), spells AS (
    SELECT *, day - (row_number() OVER (PARTITION BY origin ORDER BY day))::INTEGER AS spell FROM bad_days
)
SELECT
    origin, min(day) AS first_date, max(day) AS last_date,
    count(*) AS bad_days,
    sum(flights)::BIGINT AS flights,
    sum(disrupted)::BIGINT AS disrupted_flights,
    sum(cancellations)::BIGINT AS cancelled_flights,
    sum(weather) AS weather_minutes
FROM spells
GROUP BY origin, spell
