-- For each cancelled flight, the wait until the route's next flight that did operate.
SELECT
    flightdate, reporting_airline, flight_number_reporting_airline, lost.origin, lost.dest, crsdeptime,
    sched_dep, next_dep,
    date_diff('minute', sched_dep, next_dep) AS wait_minutes
FROM (SELECT * FROM timeline WHERE is_cancelled) lost
ASOF LEFT JOIN (SELECT origin, dest, sched_dep AS next_dep FROM timeline WHERE NOT is_cancelled) operated
    ON lost.origin = operated.origin AND lost.dest = operated.dest AND sched_dep <= next_dep
