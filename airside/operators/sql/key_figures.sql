-- The rows of the five summaries in one table.
SELECT
    table_name, reporting_airline, origin, origincityname, dest, destcityname, airportcode, year, month,
    primarydelayreason,
    coalesce(total_flights, incident_count) AS flights,
    coalesce(delayed_flights, total_delayed_flights, total_delayed) AS delayed,
    coalesce(avg_arr_delay_min, total_delay_minutes) AS delay_minutes
FROM (
    SELECT 'agg_airline_performance' AS table_name, * FROM airline_performance
    UNION ALL BY NAME SELECT 'agg_route_performance' AS table_name, * FROM route_performance
    UNION ALL BY NAME SELECT 'agg_airport_performance' AS table_name, * FROM airport_performance
    UNION ALL BY NAME SELECT 'agg_monthly_trends' AS table_name, * FROM monthly_trends
    UNION ALL BY NAME SELECT 'agg_delay_reasons' AS table_name, * FROM delay_reasons
)
