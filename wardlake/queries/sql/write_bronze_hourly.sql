-- with: delivered
SELECT
    strftime(ingestion_time, 'year=%Y/month=%m/day=%d/hour=%H') AS hour_folder,
    count(*) AS event_count,
    count(DISTINCT (source_dataset, batch_id)) AS batch_count,
    count(*) - count(event_timestamp) AS untimed_events,
    min(event_timestamp) AS first_event_at,
    max(event_timestamp) AS last_event_at
FROM delivered
GROUP BY ALL
