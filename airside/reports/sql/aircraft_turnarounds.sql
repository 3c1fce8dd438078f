-- Planned and actual ground time between an aircraft's consecutive legs.
SELECT
    b.flightdate, b.reporting_airline, b.flight_number_reporting_airline, b.origin, b.dest, b.crsdeptime,
    b.tail_number,
    a.origin AS inbound_origin,
    date_diff('minute', a.sched_arr, b.sched_dep) AS planned_minutes,
    date_diff('minute', a.actual_arr, b.actual_dep) AS actual_minutes,
    a.arrdelay AS inbound_delay,
    b.depdelay AS outbound_delay
FROM legs a
JOIN legs b ON b.tail_number = a.tail_number AND b.leg = a.leg + 1
WHERE b.turned_around
