-- The enriched flights that can be placed in time, with their four moments in UTC.
SELECT
    enriched.*,
    coalesce(cancelled = 1, false) AS is_cancelled,
    flightdateparsed::TIMESTAMP + to_minutes(hhmm // 100 * 60 + hhmm % 100 - utc_offset_minutes) AS sched_dep,
    sched_dep + to_minutes(CASE WHEN floor(crselapsedtime) BETWEEN 1 AND 10000 THEN floor(crselapsedtime)::BIGINT END)
        AS sched_arr,
    CASE WHEN NOT is_cancelled AND abs(floor(depdelay)) <= 10000
        THEN sched_dep + to_minutes(floor(depdelay)::BIGINT) END AS actual_dep,
    CASE WHEN NOT is_cancelled AND abs(floor(arrdelay)) <= 10000
        THEN sched_arr + to_minutes(floor(arrdelay)::BIGINT) END AS actual_arr
FROM (
    SELECT *, CASE WHEN crsdeptime SIMILAR TO '[0-9]{1,4}' THEN try_cast(crsdeptime AS INTEGER) END AS hhmm
    FROM enriched
) enriched
JOIN airports ON airport_code = origin
WHERE hhmm <= 2400 AND hhmm % 100 < 60 AND flightdateparsed IS NOT NULL AND utc_offset_minutes IS NOT NULL
