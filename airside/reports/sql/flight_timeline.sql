-- Each flight's scheduled and actual moments in UTC.
SELECT
    flightdate, reporting_airline, flight_number_reporting_airline, origin, dest, crsdeptime,
    tail_number, is_cancelled, sched_dep, sched_arr, actual_dep, actual_arr
FROM timeline
