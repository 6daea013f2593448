-- with: typed=delivered, flagged, readings
WITH onsets AS (
    SELECT patient_id, min(deterioration_hour) AS onset_hour FROM readings WHERE deterioration_hour >= 0 GROUP BY ALL
), signals AS (
    SELECT
        patient_id, onset_hour, onset_hour - hour_from_admission AS ahead,
        unnest(['abnormal_vitals', 'high_sepsis_risk', 'nurse_alert']) AS signal_name,
        unnest([abnormal, high_risk, alerted]) AS fired
    FROM readings JOIN onsets USING (patient_id)
)
SELECT
    patient_id, signal_name, onset_hour,
    count(*) FILTER (ahead BETWEEN 1 AND 12) AS run_up_readings,
    count(*) FILTER (ahead BETWEEN 1 AND 12 AND fired) AS fired_readings,
    max(ahead) FILTER (ahead BETWEEN 1 AND 12 AND fired) AS lead_hours
FROM signals
GROUP BY ALL
