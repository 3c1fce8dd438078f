-- Gaps, malformed records, lateness and disorder per topic partition.
WITH records AS (
    SELECT * REPLACE (CASE WHEN reason IS NULL THEN event_time END AS event_time) FROM parsed
), in_order AS (
    SELECT *, lag(topic_offset) OVER arrival AS last_offset, max(event_time) OVER arrival AS newest
    FROM records
    WINDOW arrival AS (PARTITION BY topic_partition ORDER BY topic_offset)
)
SELECT
    topic_partition,
    count(*) AS records,
    count(*) FILTER (topic_offset - last_offset > 1) AS gaps,
    coalesce(sum(topic_offset - last_offset - 1), 0)::BIGINT AS missing_offsets,
    count(reason) AS malformed_records,
    count(*) FILTER (broker_time > event_time + INTERVAL 10 MINUTE) AS late_events,
    count(*) FILTER (event_time < newest) AS out_of_order_events,
    max(epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS max_lag_seconds
FROM in_order
GROUP BY topic_partition
