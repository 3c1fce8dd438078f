-- Each airport's busiest sixty minutes of the year.
WITH movements AS (
    SELECT origin AS airport_code, sched_dep AS instant FROM timeline
    UNION ALL
    SELECT dest, sched_arr FROM timeline WHERE sched_arr IS NOT NULL
), loads AS (
    SELECT *, count(*) OVER (
        PARTITION BY airport_code ORDER BY instant RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECOND FOLLOWING
    ) AS load
    FROM movements
)
SELECT
    airport_code, year(instant)::INTEGER AS year,
    count(*) AS movements,
    max(load) AS peak_movements,
    first(instant ORDER BY load DESC, instant) AS peak_start
FROM loads
GROUP BY ALL
