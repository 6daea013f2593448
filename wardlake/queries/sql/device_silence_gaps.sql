-- with: typed=delivered, flagged, readings, timelines
SELECT
    sim_device_id, patient_id,
    lag(event_timestamp) OVER (PARTITION BY sim_device_id, patient_id ORDER BY position) AS silent_from,
    event_timestamp AS resumed_at,
    (epoch_us(resumed_at) - epoch_us(silent_from)) / 6e7 AS silent_minutes
FROM timelines
WHERE sim_device_id IS NOT NULL
QUALIFY silent_minutes > 120
