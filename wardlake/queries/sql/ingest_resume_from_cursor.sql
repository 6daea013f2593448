-- with: records
WITH files AS (SELECT dataset_name, count(*) - 1 AS file_rows FROM records GROUP BY ALL),
sends AS (
    SELECT *, greatest(file_rows - greatest(next_row, 0), 0) AS sent_rows
    FROM files FULL JOIN ingest_state USING (dataset_name)
)
SELECT
    dataset_name,
    sent_rows,
    greatest(next_row, 0) + sent_rows AS next_row,
    greatest(batch_id, 0) + greatest((sent_rows + 24) // 25, 1) AS batch_id,
    greatest(cycle, 0) AS cycle,
    CASE WHEN sent_rows > 0 THEN 'sent' WHEN file_rows IS NULL THEN 'dataset_missing' ELSE 'empty_or_completed' END
        AS last_status,
    IF(sent_rows = 0, 0, (sent_rows - 1) % 25 + 1) AS last_sent_count,
    greatest(total_sent, 0) + sent_rows AS total_sent
FROM sends
