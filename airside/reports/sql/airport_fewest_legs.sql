-- The fewest legs, and then miles, between two airports on one airline.
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT reporting_airline, origin, dest, min(distance) AS miles
    FROM cleaned
    WHERE reporting_airline IS NOT NULL AND distance IS NOT NULL AND origin <> dest
    GROUP BY ALL
), paths (reporting_airline, origin, dest, legs, miles) USING KEY (reporting_airline, origin, dest) AS (
    SELECT reporting_airline, origin, dest, 1, miles FROM edges
    UNION ALL
    SELECT p.reporting_airline, p.origin, e.dest, p.legs + 1, min(p.miles + e.miles)
    FROM paths p
    JOIN edges e ON e.reporting_airline = p.reporting_airline AND e.origin = p.dest AND e.dest <> p.origin
    ANTI JOIN recurring.paths known
        ON known.reporting_airline = p.reporting_airline AND known.origin = p.origin AND known.dest = e.dest
    GROUP BY 1, 2, 3, 4
)
SELECT * FROM paths
