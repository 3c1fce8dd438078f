-- Flights with several valid reports, and the columns in which those disagree.
SELECT
    flightdate, reporting_airline, flight_number_reporting_airline, origin, dest, crsdeptime,
    count(*) AS reports,
    count(DISTINCT (
        tail_number, origincityname, originstate, destcityname, deststate, deptime, depdelay, depdelayminutes,
        crsarrtime, arrtime, arrdelay, arrdelayminutes, crselapsedtime, actualelapsedtime, airtime, distance,
        cancelled, cancellationcode, diverted, carrierdelay, weatherdelay, nasdelay, securitydelay,
        lateaircraftdelay
    )) AS versions,
    count(DISTINCT source_file) AS files,
    concat_ws(',',
        if(count(DISTINCT [tail_number]) > 1, 'tail_number', NULL),
        if(count(DISTINCT [origincityname]) > 1, 'origincityname', NULL),
        if(count(DISTINCT [originstate]) > 1, 'originstate', NULL),
        if(count(DISTINCT [destcityname]) > 1, 'destcityname', NULL),
        if(count(DISTINCT [deststate]) > 1, 'deststate', NULL),
        if(count(DISTINCT [deptime]) > 1, 'deptime', NULL),
        if(count(DISTINCT [depdelay]) > 1, 'depdelay', NULL),
        if(count(DISTINCT [depdelayminutes]) > 1, 'depdelayminutes', NULL),
        if(count(DISTINCT [crsarrtime]) > 1, 'crsarrtime', NULL),
        if(count(DISTINCT [arrtime]) > 1, 'arrtime', NULL),
        if(count(DISTINCT [arrdelay]) > 1, 'arrdelay', NULL),
        if(count(DISTINCT [arrdelayminutes]) > 1, 'arrdelayminutes', NULL),
        if(count(DISTINCT [crselapsedtime]) > 1, 'crselapsedtime', NULL),
        if(count(DISTINCT [actualelapsedtime]) > 1, 'actualelapsedtime', NULL),
        if(count(DISTINCT [airtime]) > 1, 'airtime', NULL),
        if(count(DISTINCT [distance]) > 1, 'distance', NULL),
        if(count(DISTINCT [cancelled]) > 1, 'cancelled', NULL),
        if(count(DISTINCT [cancellationcode]) > 1, 'cancellationcode', NULL),
        if(count(DISTINCT [diverted]) > 1, 'diverted', NULL),
        if(count(DISTINCT [carrierdelay]) > 1, 'carrierdelay', NULL),
        if(count(DISTINCT [weatherdelay]) > 1, 'weatherdelay', NULL),
        if(count(DISTINCT [nasdelay]) > 1, 'nasdelay', NULL),
        if(count(DISTINCT [securitydelay]) > 1, 'securitydelay', NULL),
        if(count(DISTINCT [lateaircraftdelay]) > 1, 'lateaircraftdelay', NULL)
    ) AS differing_columns
FROM reports
WHERE valid
GROUP BY ALL
HAVING count(*) > 1
