-- How many months after its flights each month's reports came in.
WITH dated AS (
    SELECT source_file, date_trunc('month', try_cast(flightdate AS DATE)) AS flown
    FROM reports
    WHERE valid AND flightdate SIMILAR TO '\d{4}-\d\d-\d\d' AND flightdate >= '0001' AND flown IS NOT NULL
), files AS (
    SELECT source_file, flown AS delivered
    FROM dated
    GROUP BY source_file, flown
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY count(*) DESC, flown DESC) = 1
), lags AS (
    SELECT
        year(flown)::INTEGER AS year,
        month(flown)::INTEGER AS month,
        date_diff('month', flown, delivered)::INTEGER AS months_late,
        count(*) AS reports
    FROM dated JOIN files USING (source_file)
    GROUP BY ALL
)
SELECT
    *,
    sum(reports) OVER (PARTITION BY year, month ORDER BY months_late) / sum(reports) OVER (PARTITION BY year, month)
        AS share_by_then
FROM lags
