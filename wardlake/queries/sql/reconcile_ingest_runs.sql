WITH reported AS (SELECT dataset_name, batch_id, max(sent_count) AS reported_rows FROM ingest_runs GROUP BY ALL),
stored AS (SELECT source_dataset AS dataset_name, batch_id, csv_row_number FROM observations)
SELECT
    dataset_name, batch_id, reported_rows,
    count(csv_row_number) AS stored_rows,
    count(DISTINCT csv_row_number) AS distinct_rows,
    CASE
        WHEN reported_rows IS NULL THEN 'unreported'
        WHEN stored_rows = 0 THEN IF(reported_rows = 0, 'idle', 'lost')
        WHEN distinct_rows <> reported_rows THEN IF(distinct_rows < reported_rows, 'short', 'surplus')
        ELSE IF(stored_rows > distinct_rows, 'duplicated', 'ok')
    END AS verdict
FROM reported FULL JOIN stored USING (dataset_name, batch_id)
GROUP BY dataset_name, batch_id, reported_rows
