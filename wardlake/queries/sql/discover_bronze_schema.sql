-- with: objects, fields
WITH counts AS (
    SELECT
        name AS field_name,
        (SELECT count(*) FROM objects) - count(*) AS absent_lines,
        count(*) FILTER (kind = 'NULL') AS null_values,
        count(*) FILTER (kind = 'BOOLEAN') AS boolean_values,
        count(*) FILTER (kind IN ('BIGINT', 'UBIGINT')) AS integer_values,
        count(*) FILTER (kind = 'DOUBLE') AS float_values,
        count(*) FILTER (kind IN ('VARCHAR', 'ARRAY', 'OBJECT')) AS text_values
    FROM fields
    GROUP BY name
)
SELECT
    field_name,
    CASE
        WHEN text_values > 0 OR boolean_values + integer_values + float_values = 0 THEN 'string'
        WHEN boolean_values > 0 THEN IF(integer_values + float_values = 0, 'boolean', 'string')
        ELSE IF(float_values > 0, 'double', 'long')
    END AS merged_type,
    * EXCLUDE (field_name)
FROM counts
