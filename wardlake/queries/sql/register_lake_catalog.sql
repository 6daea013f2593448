-- with: objects, fields, converted, cast_events, typed=identified_events, flagged
SELECT
    'bronze' AS lake_zone, regexp_replace(file_path, '/?[^/]*$', '') AS hour_folder,
    NULL::DATE AS event_date, NULL::VARCHAR AS department, count(*) AS row_count
FROM bronze_lines
WHERE regexp_matches(raw_line, '[^\s\pZ]')
GROUP BY ALL
UNION ALL BY NAME
SELECT 'silver' AS lake_zone, event_date, department, count(*) AS row_count FROM flagged GROUP BY ALL
UNION ALL BY NAME
SELECT 'gold' AS lake_zone, event_date, count(DISTINCT (department, admission_type, sepsis_risk_category)) AS row_count
FROM flagged
GROUP BY ALL
