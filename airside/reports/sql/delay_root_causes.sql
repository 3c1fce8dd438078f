-- Late-aircraft minutes traced back leg by leg.
WITH RECURSIVE minutes AS MATERIALIZED (
    SELECT
        tail_number, leg, reporting_airline, turned_around,
        [greatest(cause, 0) FOR cause IN [carrierdelay, weatherdelay, nasdelay, securitydelay, 0]] AS direct,
        greatest(lateaircraftdelay, 0) AS late
    FROM legs
), linked AS MATERIALIZED (
    SELECT *, turned_around AND late > 0
        AND lag(list_sum(direct) + late) OVER (PARTITION BY tail_number ORDER BY leg) > 0 AS traceable
    FROM minutes
), traced AS (
    SELECT tail_number, leg, reporting_airline, direct, [0, 0, 0, 0, late] AS inherited
    FROM linked
    WHERE NOT traceable
    UNION ALL
    SELECT
        b.tail_number, b.leg, b.reporting_airline, b.direct,
        [b.late * (a.direct[i] + a.inherited[i]) / list_sum(a.direct || a.inherited) FOR i IN [1, 2, 3, 4, 5]]
    FROM traced a
    JOIN linked b ON b.tail_number = a.tail_number AND b.leg = a.leg + 1 AND b.traceable
)
SELECT reporting_airline, root_cause, sum(own) AS direct_minutes, sum(passed_on) AS inherited_minutes
FROM (
    SELECT
        reporting_airline,
        unnest(['Carrier', 'Weather', 'NAS', 'Security', 'Untraced']) AS root_cause,
        unnest(direct) AS own,
        unnest(inherited) AS passed_on
    FROM traced
)
GROUP BY ALL
