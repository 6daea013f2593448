-- Readings with a patient and a time, numbered in each patient's order.
SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY event_timestamp, sim_patient_id) AS position
FROM readings
WHERE patient_id IS NOT NULL AND event_timestamp IS NOT NULL
