-- What the winning revisions change in loaded flights.
SELECT
    c.flightdate, c.reporting_airline, c.flight_number_reporting_airline, c.origin, c.dest, c.crsdeptime,
    r.revision_id,
    concat_ws(',',
        if(c.tail_number IS DISTINCT FROM r.tail_number, 'tail_number', NULL),
        if(c.origincityname IS DISTINCT FROM r.origincityname, 'origincityname', NULL),
        if(c.originstate IS DISTINCT FROM r.originstate, 'originstate', NULL),
        if(c.destcityname IS DISTINCT FROM r.destcityname, 'destcityname', NULL),
        if(c.deststate IS DISTINCT FROM r.deststate, 'deststate', NULL),
        if(c.deptime IS DISTINCT FROM r.deptime, 'deptime', NULL),
        if(c.depdelay IS DISTINCT FROM r.depdelay, 'depdelay', NULL),
        if(c.depdelayminutes IS DISTINCT FROM r.depdelayminutes, 'depdelayminutes', NULL),
        if(c.crsarrtime IS DISTINCT FROM r.crsarrtime, 'crsarrtime', NULL),
        if(c.arrtime IS DISTINCT FROM r.arrtime, 'arrtime', NULL),
        if(c.arrdelay IS DISTINCT FROM r.arrdelay, 'arrdelay', NULL),
        if(c.arrdelayminutes IS DISTINCT FROM r.arrdelayminutes, 'arrdelayminutes', NULL),
        if(c.crselapsedtime IS DISTINCT FROM r.crselapsedtime, 'crselapsedtime', NULL),
        if(c.actualelapsedtime IS DISTINCT FROM r.actualelapsedtime, 'actualelapsedtime', NULL),
        if(c.airtime IS DISTINCT FROM r.airtime, 'airtime', NULL),
        if(c.distance IS DISTINCT FROM r.distance, 'distance', NULL),
        if(c.cancelled IS DISTINCT FROM r.cancelled, 'cancelled', NULL),
        if(c.cancellationcode IS DISTINCT FROM r.cancellationcode, 'cancellationcode', NULL),
        if(c.diverted IS DISTINCT FROM r.diverted, 'diverted', NULL),
        if(c.carrierdelay IS DISTINCT FROM r.carrierdelay, 'carrierdelay', NULL),
        if(c.weatherdelay IS DISTINCT FROM r.weatherdelay, 'weatherdelay', NULL),
        if(c.nasdelay IS DISTINCT FROM r.nasdelay, 'nasdelay', NULL),
        if(c.securitydelay IS DISTINCT FROM r.securitydelay, 'securitydelay', NULL),
        if(c.lateaircraftdelay IS DISTINCT FROM r.lateaircraftdelay, 'lateaircraftdelay', NULL)
    ) AS changed_columns,
    CASE WHEN c.cancelled = 1 THEN 'Cancelled' WHEN c.arrdelayminutes IS NULL THEN 'Unknown'
        WHEN c.arrdelayminutes < 15 THEN 'OnTime' WHEN c.arrdelayminutes < 60 THEN 'Minor'
        WHEN c.arrdelayminutes < 180 THEN 'Major' ELSE 'Severe' END AS old_category,
    CASE WHEN r.cancelled = 1 THEN 'Cancelled' WHEN r.arrdelayminutes IS NULL THEN 'Unknown'
        WHEN r.arrdelayminutes < 15 THEN 'OnTime' WHEN r.arrdelayminutes < 60 THEN 'Minor'
        WHEN r.arrdelayminutes < 180 THEN 'Major' ELSE 'Severe' END AS new_category,
    r.arrdelayminutes - c.arrdelayminutes AS arr_delay_change
FROM cleaned c
JOIN revisions r ON c.flightdate IS NOT DISTINCT FROM r.flightdate
    AND c.reporting_airline IS NOT DISTINCT FROM r.reporting_airline
    AND c.flight_number_reporting_airline IS NOT DISTINCT FROM r.flight_number_reporting_airline
    AND c.origin IS NOT DISTINCT FROM r.origin
    AND c.dest IS NOT DISTINCT FROM r.dest
    AND c.crsdeptime IS NOT DISTINCT FROM r.crsdeptime
WHERE changed_columns <> ''
