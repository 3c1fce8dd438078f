-- The linked groups of airports in each airline's monthly network, from the transitive closure.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT reporting_airline, year, month, unnest([origin, dest]) AS here, unnest([dest, origin]) AS there
    FROM enriched
    WHERE year IS NOT NULL AND reporting_airline IS NOT NULL AND cancelled IS DISTINCT FROM 1
), closure AS (
    SELECT reporting_airline, year, month, here AS airport_code, here FROM links
    UNION
    SELECT reporting_airline, year, month, airport_code, there
    FROM closure JOIN links USING (reporting_airline, year, month, here)
)
SELECT reporting_airline, year, month, airport_code, min(here) AS component, count(*) AS component_size
FROM closure
GROUP BY ALL
