-- Delays by airport, weekday and local hour of departure.
SELECT
    origin, dayofweek,
    CASE WHEN hhmm <= 2400 AND hhmm % 100 < 60 THEN hhmm // 100 % 24 END AS dep_hour,
    count(*) AS flights,
    count(*) FILTER (isdelayed) AS delayed_flights,
    count(*) FILTER (isdelayed) / count(*) AS delay_rate,
    avg(depdelayminutes) AS avg_dep_delay_min
FROM (
    SELECT *, CASE WHEN crsdeptime SIMILAR TO '[0-9]{1,4}' THEN try_cast(crsdeptime AS INTEGER) END AS hhmm
    FROM enriched
)
GROUP BY ALL
