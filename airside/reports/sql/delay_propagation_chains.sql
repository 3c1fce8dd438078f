-- Runs of legs that pass a delay on.
WITH links AS (
    SELECT *, coalesce(turned_around AND isdelayed AND lateaircraftdelay > 0
        AND lag(isdelayed) OVER (PARTITION BY tail_number ORDER BY leg), false) AS inherits
    FROM legs
), members AS (
    SELECT *, max(leg) FILTER (NOT inherits) OVER (PARTITION BY tail_number ORDER BY leg) AS root FROM links
), chains AS (
    SELECT
        tail_number, root AS leg,
        count(*) AS length,
        arg_max(dest, members.leg) AS last_dest,
        sum(arrdelayminutes) AS total_delay_minutes,
        sum(lateaircraftdelay) FILTER (inherits) AS knock_on_minutes
    FROM members
    GROUP BY tail_number, root
)
SELECT
    flightdate, reporting_airline, flight_number_reporting_airline, origin, dest, crsdeptime, tail_number,
    primarydelayreason AS root_reason, length AS legs, last_dest, total_delay_minutes, knock_on_minutes
FROM chains JOIN legs USING (tail_number, leg)
WHERE length > 1
