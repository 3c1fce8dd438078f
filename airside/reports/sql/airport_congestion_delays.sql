-- Each airport's mean departure delay by the number of departures scheduled in the same hour.
WITH clocked AS (
    SELECT *, CASE WHEN crsdeptime SIMILAR TO '[0-9]{1,4}' THEN try_cast(crsdeptime AS INTEGER) END AS hhmm
    FROM enriched
), loaded AS (
    SELECT *, count(*) OVER (PARTITION BY origin, flightdateparsed + to_hours(hhmm // 100)) AS departures_in_hour
    FROM clocked
    WHERE flightdateparsed IS NOT NULL AND hhmm <= 2400 AND hhmm % 100 < 60
)
SELECT origin, departures_in_hour, count(*) // departures_in_hour AS hours, avg(depdelayminutes) AS avg_dep_delay_min
FROM loaded
GROUP BY origin, departures_in_hour
