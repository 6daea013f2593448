-- The events that reach silver.
SELECT * EXCLUDE (names) FROM cast_events WHERE sim_patient_id IS NOT NULL
