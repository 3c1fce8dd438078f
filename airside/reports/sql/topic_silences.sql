-- The spans of more than 15 minutes in which a topic partition received nothing, up to the topic's latest record.
SELECT
    topic_partition,
    received AS silent_from,
    coalesce(lead(received) OVER in_order, max(received) OVER ()) AS silent_until,
    date_diff('microsecond', silent_from, silent_until) / 1e6 AS silent_seconds,
    lead(received) OVER in_order IS NULL AS is_open
FROM (SELECT DISTINCT topic_partition, make_timestamp(epoch_us(broker_time)) AS received FROM flight_events)
WINDOW in_order AS (PARTITION BY topic_partition ORDER BY received)
QUALIFY silent_seconds > 15 * 60
