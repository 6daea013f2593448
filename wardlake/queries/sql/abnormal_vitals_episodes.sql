-- with: typed=delivered, flagged, readings, timelines
WITH islands AS (
    SELECT
        *,
        lead(event_timestamp) OVER (PARTITION BY patient_id ORDER BY position) AS next_at,
        position - row_number() OVER (PARTITION BY patient_id, abnormal ORDER BY position) AS island
    FROM timelines
)
SELECT
    patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY island) AS episode_no,
    min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
    first(department ORDER BY position) AS department,
    count(*) AS readings, count(*) FILTER (alerted) AS nurse_alerts,
    last(next_at ORDER BY position) AS resolved_at
FROM islands
WHERE abnormal
GROUP BY patient_id, island
