-- with: typed=delivered, flagged
SELECT
    department, admission_type, sepsis_risk_category, count(*) AS total_records,
    count(DISTINCT sim_patient_id) AS source_rows, count(DISTINCT patient_id) AS patients,
    count(DISTINCT sim_device_id) AS devices
FROM flagged
GROUP BY ALL
