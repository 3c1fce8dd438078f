-- Per airline and rule, the flights checked and those that break it.
WITH outcomes (reporting_airline, rule_name, applies, holds) AS (
    SELECT reporting_airline, 'dep_minutes', depdelayminutes + depdelay IS NOT NULL,
        abs(depdelayminutes - greatest(depdelay, 0)) < 0.01
    FROM cleaned
    UNION ALL
    SELECT reporting_airline, 'arr_minutes', arrdelayminutes + arrdelay IS NOT NULL,
        abs(arrdelayminutes - greatest(arrdelay, 0)) < 0.01
    FROM cleaned
    UNION ALL
    SELECT reporting_airline, 'elapsed', arrdelay + depdelay + actualelapsedtime + crselapsedtime IS NOT NULL,
        abs((arrdelay - depdelay) - (actualelapsedtime - crselapsedtime)) < 0.01
    FROM cleaned
    UNION ALL
    SELECT reporting_airline, 'air_time', airtime + actualelapsedtime IS NOT NULL,
        airtime > 0 AND airtime <= actualelapsedtime
    FROM cleaned
    UNION ALL
    SELECT reporting_airline, 'cause_sum', arrdelayminutes >= 15,
        abs(arrdelayminutes - list_sum([0, carrierdelay, weatherdelay, nasdelay, securitydelay, lateaircraftdelay]))
            < 0.01
    FROM cleaned
    UNION ALL
    SELECT reporting_airline, 'cancel_code', cancelled IS NOT NULL,
        (cancelled = 1) = (coalesce(cancellationcode, '') <> '')
    FROM cleaned
)
SELECT
    reporting_airline, rule_name,
    count(*) FILTER (applies) AS checked,
    count(*) FILTER (applies AND NOT holds) AS violations
FROM outcomes
GROUP BY ALL
