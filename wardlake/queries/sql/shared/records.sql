-- The header (row -1) and the non-empty lines of every upload, split into unquoted cells.
WITH lines AS (
    SELECT
        dataset_name, line_no, line_no = min(line_no) OVER (PARTITION BY dataset_name) AS is_header,
        IF(is_header, regexp_replace(raw_line, '^\x{FEFF}', ''), raw_line) AS line
    FROM csv_lines
)
SELECT
    dataset_name,
    row_number() OVER (PARTITION BY dataset_name ORDER BY line_no) - 2 AS csv_row_number,
    [IF(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) IF line <> ''] AS cells
FROM lines
WHERE is_header OR line <> ''
