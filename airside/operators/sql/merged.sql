-- The cleaned flights after all revisions, with their parsed date.
SELECT
    *,
    CASE WHEN flightdate SIMILAR TO '\d{4}-\d\d-\d\d' AND flightdate >= '0001' THEN try_cast(flightdate AS DATE) END
        AS day
FROM (FROM cleaned UNION ALL BY NAME FROM revisions)
QUALIFY row_number() OVER (
    PARTITION BY flightdate, reporting_airline, flight_number_reporting_airline, origin, dest, crsdeptime
    ORDER BY revision_id NULLS LAST
) = 1
