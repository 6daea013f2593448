SELECT
    regexp_replace(file_path, '/?[^/]*$', '') AS hour_folder,
    count(DISTINCT file_path) AS files_before,
    count(*) FILTER (NOT kept) AS blank_lines,
    count(*) FILTER (kept) AS line_count,
    sum(IF(kept, strlen(raw_line), 0))::BIGINT AS line_bytes
FROM (SELECT *, regexp_matches(raw_line, '[^\s\pZ]') AS kept FROM bronze_lines)
GROUP BY ALL
