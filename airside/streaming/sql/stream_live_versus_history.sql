-- Each event paired with the past flights of its airline on its route.
WITH history AS (
    SELECT airline_name AS airline, origin, dest AS destination, arrdelayminutes
    FROM cleaned JOIN airlines ON airline_code = reporting_airline
)
SELECT
    topic_partition, topic_offset, flight_id, delay_minutes,
    count(arrdelayminutes) AS history_flights,
    avg(arrdelayminutes) AS history_avg_delay,
    avg((arrdelayminutes < delay_minutes)::INTEGER) AS history_share_below
FROM live LEFT JOIN history USING (airline, origin, destination)
GROUP BY ALL
