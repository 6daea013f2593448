-- The typed observations, with their times as UTC wall clock.
SELECT
    sim_patient_id, source_dataset, simulation_type, sim_device_id, sim_gateway_id, department,
    batch_id, cycle, csv_row_number,
    make_timestamp(epoch_us(event_timestamp)) AS event_timestamp,
    make_timestamp(epoch_us(ingestion_time)) AS ingestion_time,
    patient_id, admission_type, heart_rate, respiratory_rate, spo2_pct, temperature_c, systolic_bp, diastolic_bp,
    oxygen_flow, wbc_count, lactate, creatinine, crp_level, hemoglobin, sepsis_risk_score, baseline_risk_score,
    hour_from_admission, mobility_score, nurse_alert, age, comorbidity_index, los_hours, deterioration_event,
    deterioration_within_12h_from_admission, deterioration_hour, deterioration_next_12h
FROM observations
