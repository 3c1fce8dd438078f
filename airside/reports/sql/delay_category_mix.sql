-- Each airline's yearly flights across the delay categories.
SELECT
    reporting_airline, year,
    count(*) AS flights,
    count(*) FILTER (delaycategory = 'OnTime') AS on_time_flights,
    count(*) FILTER (delaycategory = 'Minor') AS minor_flights,
    count(*) FILTER (delaycategory = 'Major') AS major_flights,
    count(*) FILTER (delaycategory = 'Severe') AS severe_flights,
    count(*) FILTER (delaycategory = 'Cancelled') AS cancelled_flights,
    count(*) FILTER (delaycategory = 'Unknown') AS unknown_flights
FROM enriched
GROUP BY ALL
