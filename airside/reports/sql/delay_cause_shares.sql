-- The delay minutes at each arrival airport and season, split over the five causes.
WITH causes AS (
    SELECT
        dest, season,
        unnest(['Carrier', 'Weather', 'NAS', 'Security', 'LateAircraft']) AS cause,
        unnest([carrierdelay, weatherdelay, nasdelay, securitydelay, lateaircraftdelay]) AS minutes
    FROM enriched
)
SELECT
    dest, season, cause,
    count(*) FILTER (minutes > 0) AS affected_flights,
    sum(greatest(minutes, 0)) AS delay_minutes,
    delay_minutes / nullif(sum(delay_minutes) OVER (PARTITION BY dest, season), 0) AS minutes_share
FROM causes
GROUP BY dest, season, cause
QUALIFY minutes_share IS NOT NULL
