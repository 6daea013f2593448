-- with: delivered
SELECT
    source_dataset, batch_id, max(cycle) AS cycle, count(*) AS stored_rows,
    count(DISTINCT csv_row_number) AS sent_count,
    min(csv_row_number) AS first_row, max(csv_row_number) + 1 AS next_row,
    max(ingestion_time) AS last_ingested_at,
    (sum(sent_count) OVER (PARTITION BY source_dataset ORDER BY batch_id))::BIGINT AS total_sent
FROM delivered
GROUP BY source_dataset, batch_id
