-- The live events whose own time is within ten minutes of the broker's.
SELECT * FROM live
WHERE event_time BETWEEN broker_time - INTERVAL 10 MINUTE AND broker_time + INTERVAL 10 MINUTE
