-- What becomes of each flight when the file with the most rejected reports is withdrawn.
WITH faulty AS (
    SELECT source_file FROM reports GROUP BY source_file ORDER BY count(*) FILTER (NOT valid) DESC, source_file LIMIT 1
), remaining AS (
    SELECT * EXCLUDE (source_file, valid)
    FROM reports ANTI JOIN faulty USING (source_file)
    WHERE valid
    QUALIFY row_number() OVER (
        PARTITION BY flightdate, reporting_airline, flight_number_reporting_airline, origin, dest, crsdeptime
        ORDER BY
            tail_number NULLS FIRST, origincityname NULLS FIRST, originstate NULLS FIRST, destcityname NULLS FIRST,
            deststate NULLS FIRST, deptime NULLS FIRST, depdelay NULLS FIRST, depdelayminutes NULLS FIRST,
            crsarrtime NULLS FIRST, arrtime NULLS FIRST, arrdelay NULLS FIRST, arrdelayminutes NULLS FIRST,
            crselapsedtime NULLS FIRST, actualelapsedtime NULLS FIRST, airtime NULLS FIRST, distance NULLS FIRST,
            cancelled NULLS FIRST, cancellationcode NULLS FIRST, diverted NULLS FIRST, carrierdelay NULLS FIRST,
            weatherdelay NULLS FIRST, nasdelay NULLS FIRST, securitydelay NULLS FIRST, lateaircraftdelay NULLS FIRST
    ) = 1
)
SELECT
    was.flightdate, was.reporting_airline, was.flight_number_reporting_airline, was.origin, was.dest, was.crsdeptime,
    CASE WHEN now.origin IS NULL THEN 'removed' WHEN now IS DISTINCT FROM was THEN 'replaced' ELSE 'unchanged' END
        AS outcome,
    now.tail_number,
    now.arrdelayminutes,
    CASE WHEN now.origin IS NULL THEN NULL WHEN now.cancelled = 1 THEN 'Cancelled'
        WHEN now.arrdelayminutes IS NULL THEN 'Unknown' WHEN now.arrdelayminutes < 15 THEN 'OnTime'
        WHEN now.arrdelayminutes < 60 THEN 'Minor' WHEN now.arrdelayminutes < 180 THEN 'Major' ELSE 'Severe' END
        AS delaycategory
FROM cleaned AS was
LEFT JOIN remaining AS now
    ON (now.flightdate, now.origin, now.dest) = (was.flightdate, was.origin, was.dest)
    AND now.reporting_airline IS NOT DISTINCT FROM was.reporting_airline
    AND now.flight_number_reporting_airline IS NOT DISTINCT FROM was.flight_number_reporting_airline
    AND now.crsdeptime IS NOT DISTINCT FROM was.crsdeptime
