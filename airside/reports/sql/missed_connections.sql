-- Every connection as a pair of flights, counted per airport, airline and month.
SELECT
    inbound.dest AS airport_code, inbound.reporting_airline,
    year(inbound.sched_arr)::INTEGER AS year,
    month(inbound.sched_arr)::INTEGER AS month,
    count(*) AS connections,
    count(*) FILTER (coalesce(inbound.actual_arr > onward.sched_dep - INTERVAL 30 MINUTE, true)) AS missed,
    missed / connections AS missed_rate
FROM timeline inbound
JOIN timeline onward ON onward.reporting_airline = inbound.reporting_airline
    AND onward.origin = inbound.dest AND onward.dest <> inbound.origin
    AND onward.sched_dep BETWEEN inbound.sched_arr + INTERVAL 45 MINUTE AND inbound.sched_arr + INTERVAL 180 MINUTE
GROUP BY 1, 2, 3, 4
