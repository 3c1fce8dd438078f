-- The exact median and tail of arrival delay per airline and year.
SELECT
    reporting_airline, year,
    count(*) AS flights,
    quantile_cont(arrdelay, 0.5) AS p50,
    quantile_cont(arrdelay, 0.9) AS p90,
    quantile_cont(arrdelay, 0.99) AS p99,
    max(arrdelay) AS max_delay
FROM enriched
WHERE arrdelay IS NOT NULL
GROUP BY ALL
