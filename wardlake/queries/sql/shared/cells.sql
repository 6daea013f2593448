-- Every cleaned cell of every upload, with its type.
WITH stripped AS (
    SELECT
        dataset_name, csv_row_number, column_index, column_name AS name,
        regexp_replace(cells[column_index + 1], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS cell
    FROM records JOIN headers USING (dataset_name)
    WHERE csv_row_number >= 0
)
SELECT
    * EXCLUDE (cell),
    IF(lower(cell) IN ('', 'null', 'none', 'nan', 'na', 'n/a'), NULL, cell) AS text,
    CASE
        WHEN text IS NULL THEN 'NULL'
        WHEN lower(text) IN ('true', 'false') THEN 'BOOLEAN'
        WHEN regexp_full_match(text, '-?[0-9]+') THEN 'BIGINT'
        WHEN regexp_full_match(text, '-?[0-9]+[.][0-9]+') THEN 'DOUBLE'
        ELSE 'VARCHAR'
    END AS kind
FROM stripped
