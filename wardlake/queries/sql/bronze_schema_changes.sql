-- with: objects, fields, converted
WITH lines AS (
    SELECT
        max(text) FILTER (name = 'source_dataset') AS source_dataset,
        (max(moment) FILTER (name = 'ingestion_time'))::DATE AS change_date,
        list(name) AS names
    FROM converted
    GROUP BY file_path, line_no
), days AS (
    SELECT source_dataset, change_date, list_distinct(flatten(list(names))) AS names
    FROM lines
    WHERE source_dataset IS NOT NULL AND change_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, lag(change_date) OVER feed AS previous_date, lag(names) OVER feed AS previous_names
    FROM days
    WINDOW feed AS (PARTITION BY source_dataset ORDER BY change_date)
)
SELECT source_dataset, change_date, field_name, IF(field_name IN names, 'added', 'removed') AS change_kind, previous_date
FROM (SELECT *, unnest(list_distinct(names || previous_names)) AS field_name FROM compared WHERE previous_date IS NOT NULL)
WHERE (field_name IN names) <> (field_name IN previous_names)
