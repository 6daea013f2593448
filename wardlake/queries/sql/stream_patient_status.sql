-- with: typed=delivered, flagged
SELECT
    patient_id, event_timestamp AS last_event_at, department, sim_device_id, sepsis_risk_category,
    abnormal::INT AS abnormal_vitals_flag,
    max(event_timestamp) FILTER (abnormal) OVER patient AS last_abnormal_at,
    count(*) OVER patient AS rows_seen
FROM flagged
WHERE patient_id IS NOT NULL AND event_timestamp IS NOT NULL
WINDOW patient AS (PARTITION BY patient_id)
QUALIFY row_number() OVER (patient ORDER BY event_timestamp DESC, ingestion_time DESC, sim_patient_id DESC) = 1
