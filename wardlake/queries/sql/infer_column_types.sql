-- with: records, headers, cells
SELECT
    dataset_name, column_index, column_name,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count_if(kind = 'BOOLEAN') THEN 'boolean'
        WHEN count_if(kind = 'BIGINT' AND TRY_CAST(text AS BIGINT) IS NOT NULL) THEN 'long'
        WHEN count_if(kind IN ('BIGINT', 'DOUBLE')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS value_cells,
    count(kind) - count(text) AS null_cells
FROM headers LEFT JOIN cells USING (dataset_name, column_index)
GROUP BY ALL
