-- The raw lines that are one whole JSON object.
SELECT file_path, line_no, raw_line::JSON AS event
FROM bronze_lines
WHERE CASE WHEN json_valid(raw_line) THEN json_type(raw_line) = 'OBJECT' END
