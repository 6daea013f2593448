-- with: labelled
WITH split AS (
    SELECT
        row_id, export_name, labelled.deterioration_cases AS actual_deterioration_cases,
        row_number() OVER (export ORDER BY sha256('42:' || row_id)) <= ceil(count(*) OVER export / 4) AS held_out
    FROM labelled JOIN feature_rows USING (row_id)
    WINDOW export AS (PARTITION BY export_name)
    QUALIFY count(*) OVER export >= 10
)
SELECT
    * EXCLUDE (held_out),
    avg(actual_deterioration_cases) FILTER (NOT held_out) OVER (PARTITION BY export_name) AS training_mean
FROM split
QUALIFY held_out
