-- How far each airport pair is dominated by one airline.
WITH shares AS (
    SELECT
        least(origin, dest) AS airport_a, greatest(origin, dest) AS airport_b, year, reporting_airline,
        count(*) AS own,
        count(*) / sum(count(*)) OVER (PARTITION BY airport_a, airport_b, year) AS share
    FROM enriched
    WHERE year IS NOT NULL AND reporting_airline IS NOT NULL
    GROUP BY airport_a, airport_b, year, reporting_airline
)
SELECT
    airport_a, airport_b, year,
    sum(own)::BIGINT AS flights,
    count(*) AS airline_count,
    first(reporting_airline ORDER BY own DESC, reporting_airline) AS leader,
    max(share) AS leader_share,
    sum(share * share) AS concentration
FROM shares
GROUP BY ALL
