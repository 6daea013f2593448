-- The clean name of every column, given from left to right.
WITH RECURSIVE bases AS (
    SELECT
        dataset_name, cells,
        [CASE WHEN words = '' THEN 'column' WHEN words[1] BETWEEN '0' AND '9' THEN 'col_' || words ELSE words END
            FOR words IN [trim(regexp_replace(lower(cell), '[^a-z0-9]+', '_', 'g'), '_') FOR cell IN cells]] AS bases
    FROM records
    WHERE csv_row_number = -1
), given AS (
    SELECT *, []::VARCHAR[] AS names FROM bases
    UNION ALL
    SELECT dataset_name, cells, bases, list_append(names, [
        name FOR name IN [bases[len(names) + 1] || IF(n = 1, '', '_' || n) FOR n IN range(1, len(names) + 2)]
        IF name NOT IN names][1])
    FROM given
    WHERE len(names) < len(bases)
)
SELECT dataset_name, (len(names) - 1)::INT AS column_index, cells[len(names)] AS raw_name, names[-1] AS column_name
FROM given
WHERE len(names) > 0
