-- with: typed=delivered, flagged
WITH alarms AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY sim_device_id ORDER BY event_timestamp) AS gap
    FROM flagged
    WHERE abnormal AND sim_device_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 90 MINUTE) OVER (PARTITION BY sim_device_id ORDER BY event_timestamp) AS burst
    FROM alarms
)
SELECT
    sim_device_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
    count(*) AS abnormal_records, count(*) FILTER (alerted) AS nurse_alerts
FROM numbered
GROUP BY sim_device_id, burst
