-- The flights that a known aircraft flew, numbered per aircraft, and whether each follows a turnaround.
SELECT
    *,
    row_number() OVER rotation AS leg,
    coalesce(lag(dest) OVER rotation = origin
        AND date_diff('minute', lag(sched_arr) OVER rotation, sched_dep) BETWEEN 0 AND 360, false) AS turned_around
FROM timeline
WHERE NOT is_cancelled AND tail_number <> ''
WINDOW rotation AS (
    PARTITION BY tail_number
    ORDER BY sched_dep, flightdate, reporting_airline NULLS FIRST, flight_number_reporting_airline NULLS FIRST,
        origin, dest, crsdeptime
)
