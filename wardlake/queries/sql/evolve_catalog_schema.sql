-- with: objects, fields
WITH landed AS (
    SELECT *, IF(contains(file_path, '/hour='), split_part(file_path, '/hour=', 1), '') AS day_folder FROM bronze_lines
), days AS (
    SELECT day_folder, sum(count(*) FILTER (regexp_matches(raw_line, '[^\s\pZ]'))) OVER (ORDER BY day_folder) AS lines
    FROM landed
    GROUP BY day_folder
), kinds AS (
    SELECT name, kind, min(day_folder) AS since FROM fields JOIN landed USING (file_path, line_no) GROUP BY ALL
), types AS (
    SELECT day_folder, lines, name, CASE
        WHEN bool_and(kind = 'NULL') THEN 'string'
        WHEN bool_and(kind IN ('NULL', 'BOOLEAN')) THEN 'boolean'
        WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT')) THEN 'long'
        WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        ELSE 'string'
    END AS column_type
    FROM days JOIN kinds ON since <= day_folder
    GROUP BY day_folder, lines, name
)
SELECT
    day_folder, name AS field_name, lag(column_type) OVER (PARTITION BY name ORDER BY day_folder) AS previous_type,
    column_type, lines::BIGINT AS table_rows
FROM types
QUALIFY previous_type IS DISTINCT FROM column_type
