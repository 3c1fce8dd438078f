-- Airlines ranked by punctuality each month.
WITH ranked AS (
    SELECT
        year, month, reporting_airline,
        count(*) AS flights,
        count(*) FILTER (delaycategory = 'OnTime') / count(*) AS on_time_rate,
        rank() OVER (PARTITION BY year, month ORDER BY on_time_rate DESC)::INTEGER AS month_rank
    FROM enriched
    WHERE year IS NOT NULL AND reporting_airline IS NOT NULL
    GROUP BY year, month, reporting_airline
)
SELECT this.*, before.month_rank AS previous_rank, before.month_rank - this.month_rank AS rank_gain
FROM ranked this
LEFT JOIN ranked before ON before.reporting_airline = this.reporting_airline
    AND before.year * 12 + before.month = this.year * 12 + this.month - 1
