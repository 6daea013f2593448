WITH batches AS (
    SELECT
        dataset_name, batch_id, min(run_at) AS ran_at, NOT bool_or(sent_count > 0) AS idle,
        bool_or(run_status = 'dataset_missing') AS missing
    FROM ingest_runs
    GROUP BY ALL
), islands AS (
    SELECT
        *,
        lead(ran_at) OVER (PARTITION BY dataset_name ORDER BY batch_id) AS next_at,
        row_number() OVER (PARTITION BY dataset_name ORDER BY batch_id)
            - row_number() OVER (PARTITION BY dataset_name, idle ORDER BY batch_id) AS island
    FROM batches
)
SELECT
    dataset_name, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
    count(*) AS idle_batches, count(*) FILTER (missing) AS missing_batches,
    first(ran_at ORDER BY batch_id) AS started_at, last(next_at ORDER BY batch_id) AS recovered_at
FROM islands
WHERE idle
GROUP BY dataset_name, island
