WITH applied AS (
    SELECT DISTINCT runs.*
    FROM ingest_runs runs LEFT JOIN ingest_state USING (dataset_name)
    WHERE last_run_at IS NULL OR run_at > last_run_at
)
SELECT
    dataset_name, applied.next_row, applied.batch_id, applied.cycle,
    make_timestamp(epoch_us(run_at)) AS last_run_at, run_status AS last_status, sent_count AS last_sent_count,
    (coalesce(total_sent, 0) + sum(sent_count) OVER (PARTITION BY dataset_name))::BIGINT AS total_sent,
    count(*) OVER (PARTITION BY dataset_name) AS runs_applied
FROM applied LEFT JOIN ingest_state USING (dataset_name)
QUALIFY 1 = row_number() OVER (PARTITION BY dataset_name
    ORDER BY (run_at, applied.batch_id, applied.cycle, applied.next_row, sent_count, run_status) DESC)
UNION ALL BY NAME
SELECT * REPLACE (make_timestamp(epoch_us(last_run_at)) AS last_run_at), 0 AS runs_applied
FROM ingest_state ANTI JOIN applied USING (dataset_name)
