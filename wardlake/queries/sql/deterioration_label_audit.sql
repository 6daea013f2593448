-- with: typed=delivered, flagged, readings
SELECT
    sim_patient_id, patient_id, hour_from_admission,
    min(deterioration_hour) FILTER (deterioration_hour >= 0) OVER (PARTITION BY patient_id) AS onset_hour,
    deterioration_next_12h AS stored_label,
    IF(onset_hour - hour_from_admission BETWEEN 1 AND 12, 1, 0) AS expected_label,
    IF(stored_label IS NULL, 'missing', 'wrong') AS finding
FROM readings
WHERE patient_id IS NOT NULL
QUALIFY hour_from_admission IS NOT NULL AND stored_label IS DISTINCT FROM expected_label
