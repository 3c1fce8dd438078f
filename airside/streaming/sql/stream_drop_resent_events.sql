-- Each distinct event once.
SELECT DISTINCT flight_id, airline, origin, destination, status, delay_minutes, event_time FROM live
