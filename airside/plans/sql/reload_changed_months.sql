-- Each month's size before and after the revisions.
WITH before AS (
    SELECT year, month, count(*) AS rows_before FROM enriched GROUP BY ALL
), after AS (
    SELECT
        year(day)::INTEGER AS year,
        month(day)::INTEGER AS month,
        count(revision_id) > 0 AS rewritten,
        count(*) AS rows_after,
        count(*) FILTER (arrdelayminutes >= 15) AS delayed_after,
        count(*) FILTER (cancelled = 1) AS cancelled_after
    FROM merged
    GROUP BY ALL
)
SELECT a.year, a.month, rewritten, coalesce(rows_before, 0) AS rows_before, rows_after, delayed_after, cancelled_after
FROM after a LEFT JOIN before b ON a.year IS NOT DISTINCT FROM b.year AND a.month IS NOT DISTINCT FROM b.month
