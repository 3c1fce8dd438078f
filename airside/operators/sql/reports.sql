-- The raw reports with their numbers converted, and whether each is valid.
SELECT
    flightdate, reporting_airline, tail_number, flight_number_reporting_airline, origin, origincityname,
    originstate, dest, destcityname, deststate, crsdeptime, deptime, depdelay, depdelayminutes, crsarrtime,
    arrtime, arrdelay, arrdelayminutes, crselapsedtime, actualelapsedtime, airtime, distance, cancelled,
    cancellationcode, diverted, carrierdelay, weatherdelay, nasdelay, securitydelay, lateaircraftdelay,
    source_file,
    coalesce(origin <> '' AND dest <> '' AND flightdate IS NOT NULL AND coalesce(distance > 0, true), false) AS valid
FROM (
    SELECT
        COLUMNS(lambda name: name NOT SIMILAR TO '^(?:.*delay.*|.*elapsedtime|airtime|distance|cancelled|diverted)$'),
        nullif(nullif(try_cast(regexp_extract(
            COLUMNS('^(?:.*delay.*|.*elapsedtime|airtime|distance|cancelled|diverted)$'),
            '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS DOUBLE), 'inf'), '-inf') AS "\0"
    FROM flights_raw
)
