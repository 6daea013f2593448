-- The feature rows that have a target, typed, imputed and split.
WITH numbers AS (
    SELECT
        row_id,
        coalesce(nullif(COLUMNS('department|admission_type'), ''), 'Unknown') AS "\0",
        CASE WHEN regexp_full_match(COLUMNS('time_index|total_records|.*_cases|avg_.*'),
                ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(COLUMNS('time_index|total_records|.*_cases|avg_.*') AS DOUBLE) END AS "\0"
    FROM feature_rows
)
SELECT
    row_id, department, admission_type,
    coalesce(COLUMNS(* EXCLUDE (row_id, department, admission_type)),
        median(COLUMNS(* EXCLUDE (row_id, department, admission_type))) OVER ()) AS "\0",
    row_number() OVER (ORDER BY sha256('42:' || row_id)) <= ceil(count(*) OVER () / 4) AS is_test
FROM numbers
WHERE deterioration_cases IS NOT NULL
