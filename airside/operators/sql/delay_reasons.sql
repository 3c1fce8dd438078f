-- Flights and their minutes by main cause and year.
SELECT
    primarydelayreason, year,
    count(*) AS incident_count,
    round(sum(CASE primarydelayreason
        WHEN 'Carrier' THEN carrierdelay
        WHEN 'Weather' THEN weatherdelay
        WHEN 'NAS' THEN nasdelay
        WHEN 'Security' THEN securitydelay
        WHEN 'LateAircraft' THEN lateaircraftdelay
    END)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS total_delay_minutes
FROM enriched
WHERE primarydelayreason <> 'None'
GROUP BY ALL
ORDER BY year NULLS FIRST, incident_count DESC
