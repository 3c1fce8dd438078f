-- Codes and names that the lookup tables lack.
WITH unknown (dataset, kind, unknown_value) AS (
    SELECT 'flights', 'airport', origin FROM cleaned ANTI JOIN airports ON origin = airport_code
    UNION ALL SELECT 'flights', 'airport', dest FROM cleaned ANTI JOIN airports ON dest = airport_code
    UNION ALL SELECT 'flights', 'airline', reporting_airline
        FROM cleaned ANTI JOIN airlines ON reporting_airline = airline_code
    UNION ALL SELECT 'events', 'airport', origin FROM live ANTI JOIN airports ON origin = airport_code
    UNION ALL SELECT 'events', 'airport', destination FROM live ANTI JOIN airports ON destination = airport_code
    UNION ALL SELECT 'events', 'airline', airline FROM live ANTI JOIN airlines ON airline = airline_name
)
SELECT *, count(*) AS uses FROM unknown WHERE unknown_value IS NOT NULL GROUP BY ALL
