-- with: objects
SELECT file_path, line_no, IF(event IS NULL, 'malformed', 'no_identifier') AS reason, raw_line
FROM bronze_lines LEFT JOIN objects USING (file_path, line_no)
WHERE regexp_matches(raw_line, '[^\s\pZ]') AND json_extract_string(event, '$.sim_patient_id') IS NULL
