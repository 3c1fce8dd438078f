-- The malformed records.
SELECT topic_partition, topic_offset, broker_time, payload, reason FROM parsed WHERE reason IS NOT NULL
