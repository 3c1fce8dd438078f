-- The control totals of the five summaries.
SELECT 'airline_performance' AS table_name, count(*) AS row_count, coalesce(sum(total_flights), 0)::BIGINT AS flights,
    coalesce(sum(delayed_flights), 0)::BIGINT AS delayed
FROM airline_performance
UNION ALL
SELECT 'route_performance' AS table_name, count(*) AS row_count, coalesce(sum(total_flights), 0)::BIGINT AS flights,
    coalesce(sum(delayed_flights), 0)::BIGINT AS delayed
FROM route_performance
UNION ALL
SELECT 'airport_performance' AS table_name, count(*) AS row_count, coalesce(sum(total_flights), 0)::BIGINT AS flights,
    coalesce(sum(total_delayed_flights), 0)::BIGINT AS delayed
FROM airport_performance
UNION ALL
SELECT 'monthly_trends' AS table_name, count(*) AS row_count, coalesce(sum(total_flights), 0)::BIGINT AS flights,
    coalesce(sum(total_delayed), 0)::BIGINT AS delayed
FROM monthly_trends
UNION ALL
SELECT 'delay_reasons' AS table_name, count(*) AS row_count, coalesce(sum(incident_count), 0)::BIGINT AS flights,
    NULL::BIGINT AS delayed
FROM delay_reasons
