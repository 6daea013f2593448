-- with: typed=delivered, flagged, readings
SELECT sim_patient_id, patient_id, deterioration_next_12h AS actual
FROM readings
WHERE actual IN (0, 1) AND sha256('42:' || patient_id)[1] IN ('0', '1', '2', '3')
