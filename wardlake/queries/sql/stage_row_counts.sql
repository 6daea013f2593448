-- with: objects, fields, converted, cast_events, typed=identified_events, flagged
SELECT 'bronze' AS stage, count(*) AS row_count FROM bronze_lines WHERE regexp_matches(raw_line, '[^\s\pZ]')
UNION ALL
SELECT 'silver', count(*) FROM flagged
UNION ALL
SELECT 'gold', count(DISTINCT (event_date, department, admission_type, sepsis_risk_category)) FROM flagged
