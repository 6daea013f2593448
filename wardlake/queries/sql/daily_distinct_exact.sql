-- with: typed=delivered, flagged
SELECT
    event_date, department, admission_type, sepsis_risk_category, count(*) AS total_records,
    count(DISTINCT sim_patient_id) AS unique_source_rows, count(DISTINCT sim_device_id) AS unique_devices,
    count(DISTINCT patient_id) AS unique_patients
FROM flagged
GROUP BY ALL
