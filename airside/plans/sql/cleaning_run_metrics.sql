-- Every raw row accounted for as kept, duplicate or rejected.
SELECT
    count(*) AS raw_rows,
    (SELECT count(*) FROM cleaned) AS kept_rows,
    count(*) FILTER (valid) - (SELECT count(*) FROM cleaned) AS duplicate_rows,
    count(*) FILTER (NOT valid) AS rejected_rows,
    count(*) FILTER (coalesce(origin, '') = '') AS no_origin,
    count(*) FILTER (coalesce(dest, '') = '') AS no_dest,
    count(*) FILTER (flightdate IS NULL) AS no_date,
    count(*) FILTER (distance <= 0) AS bad_distance
FROM reports
