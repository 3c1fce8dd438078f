-- Each aircraft's monthly flying time, from how many of its legs are under way at each moment.
WITH flown AS (
    SELECT tail_number, year(actual_dep)::INTEGER AS year, month(actual_dep)::INTEGER AS month, actual_dep, actual_arr
    FROM timeline
    WHERE tail_number <> '' AND actual_arr > actual_dep
), changes AS (
    SELECT tail_number, year, month, unnest([actual_dep, actual_arr]) AS instant, unnest([1, -1]) AS change FROM flown
), stretches AS (
    SELECT
        tail_number, year, month,
        sum(sum(change)) OVER in_order AS under_way,
        date_diff('minute', instant, lead(instant) OVER in_order) AS minutes
    FROM changes
    GROUP BY tail_number, year, month, instant
    WINDOW in_order AS (PARTITION BY tail_number, year, month ORDER BY instant)
)
SELECT *
FROM (
    SELECT
        tail_number, year, month,
        count(*) AS legs,
        count(DISTINCT actual_dep::DATE) AS active_days,
        sum(date_diff('minute', actual_dep, actual_arr))::BIGINT AS block_minutes
    FROM flown
    GROUP BY ALL
)
JOIN (
    SELECT
        tail_number, year, month,
        (sum(minutes) FILTER (under_way > 0))::BIGINT AS busy_minutes,
        coalesce(max(minutes) FILTER (under_way = 0), 0) AS longest_idle_minutes
    FROM stretches
    GROUP BY ALL
) USING (tail_number, year, month)
