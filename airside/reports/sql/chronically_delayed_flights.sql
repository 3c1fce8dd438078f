-- The months in which a numbered flight was disrupted more often than not.
WITH chronic AS (
    SELECT
        reporting_airline, flight_number_reporting_airline, origin, dest, year, month,
        count(*) AS flights,
        count(*) FILTER (isdelayed OR cancelled = 1) AS disrupted_flights
    FROM enriched
    WHERE year IS NOT NULL AND reporting_airline IS NOT NULL AND flight_number_reporting_airline IS NOT NULL
    GROUP BY ALL
    HAVING flights >= 5 AND disrupted_flights > flights / 2
), marked AS (
    SELECT *, year * 12 + month AS number, lag(year * 12 + month) OVER service AS last_number
    FROM chronic
    WINDOW service AS (
        PARTITION BY reporting_airline, flight_number_reporting_airline, origin, dest ORDER BY year, month
    )
)
SELECT
    * EXCLUDE (number, last_number),
    number + 1 - max(number) FILTER (last_number IS DISTINCT FROM number - 1) OVER service AS months_in_a_row
FROM marked
WINDOW service AS (PARTITION BY reporting_airline, flight_number_reporting_airline, origin, dest ORDER BY number)
