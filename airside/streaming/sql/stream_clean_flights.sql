-- The main columns of the enriched table.
SELECT
    flightdate, reporting_airline, flight_number_reporting_airline, origin, dest, crsdeptime,
    tail_number, depdelayminutes, arrdelayminutes, year, month, delaycategory, primarydelayreason
FROM enriched
