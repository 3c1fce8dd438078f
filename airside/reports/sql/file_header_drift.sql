-- How each file's header and lines depart from the flight columns.
WITH split AS (
    SELECT
        *,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        regexp_extract_all(ltrim(line_text, chr(65279)) || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM flight_csv_lines
), headers AS (
    SELECT
        file_name,
        [lower(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) FOR field IN fields] AS names,
        [
            'flightdate', 'reporting_airline', 'tail_number', 'flight_number_reporting_airline', 'origin',
            'origincityname', 'originstate', 'dest', 'destcityname', 'deststate', 'crsdeptime', 'deptime',
            'depdelay', 'depdelayminutes', 'crsarrtime', 'arrtime', 'arrdelay', 'arrdelayminutes',
            'crselapsedtime', 'actualelapsedtime', 'airtime', 'distance', 'cancelled', 'cancellationcode',
            'diverted', 'carrierdelay', 'weatherdelay', 'nasdelay', 'securitydelay', 'lateaircraftdelay'
        ] AS expected,
        [list_position(names, name) FOR name IN expected IF list_contains(names, name)] AS places
    FROM split
    WHERE is_header
)
SELECT
    headers.file_name,
    len(names)::INTEGER AS header_fields,
    coalesce(array_to_string([name FOR name IN expected IF NOT list_contains(names, name)], ','), '')
        AS missing_columns,
    coalesce(array_to_string([name FOR name IN names IF name <> '' AND NOT list_contains(expected, name)], ','), '')
        AS extra_columns,
    places <> list_sort(places) AS reordered,
    count(line_no) AS data_lines,
    count(*) FILTER (len(fields) <> len(names)) AS ragged_lines
FROM headers
LEFT JOIN split ON split.file_name = headers.file_name AND NOT is_header AND regexp_matches(line_text, '\S')
GROUP BY headers.file_name, names, expected, places
