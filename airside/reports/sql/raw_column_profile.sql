-- Gaps, unreadable numbers and ranges in every raw flight column.
WITH padded AS (
    -- One row that doesn't count keeps every column in the result, even without input.
    SELECT *, true AS counts FROM flights_raw UNION ALL BY NAME SELECT false AS counts
), cells AS (
    SELECT
        column_name, cell, counts,
        column_name SIMILAR TO '.*delay.*|.*elapsedtime|airtime|distance|cancelled|diverted' AS is_numeric,
        try_cast(regexp_extract(cell, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS reading,
        CASE WHEN is_numeric AND isfinite(reading) THEN reading END AS number
    FROM padded UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        flightdate, reporting_airline, tail_number, flight_number_reporting_airline, origin, origincityname,
        originstate, dest, destcityname, deststate, crsdeptime, deptime, depdelay, depdelayminutes, crsarrtime,
        arrtime, arrdelay, arrdelayminutes, crselapsedtime, actualelapsedtime, airtime, distance, cancelled,
        cancellationcode, diverted, carrierdelay, weatherdelay, nasdelay, securitydelay, lateaircraftdelay
    ))
)
SELECT
    column_name,
    count(*) FILTER (cell IS NULL AND counts) AS null_rows,
    count(*) FILTER (cell = '') AS empty_rows,
    count(DISTINCT cell) AS distinct_values,
    max(length(cell))::INTEGER AS max_length,
    CASE WHEN is_numeric THEN count(*) FILTER (cell <> '' AND number IS NULL) END AS unreadable_rows,
    min(number) AS min_value,
    max(number) AS max_value
FROM cells
GROUP BY column_name, is_numeric
