-- with: records, headers, cells
PIVOT (SELECT dataset_name, csv_row_number, name, text FROM cells)
ON name IN (
    'patient_id', 'admission_type', 'department', 'event_time', 'heart_rate', 'respiratory_rate', 'spo2_pct',
    'temperature_c', 'systolic_bp', 'diastolic_bp', 'oxygen_flow', 'wbc_count', 'lactate', 'creatinine', 'crp_level',
    'hemoglobin', 'sepsis_risk_score', 'baseline_risk_score', 'hour_from_admission', 'mobility_score', 'nurse_alert',
    'age', 'comorbidity_index', 'los_hours', 'deterioration_event', 'deterioration_within_12h_from_admission',
    'deterioration_hour', 'deterioration_next_12h', 'nurse_note')
USING max(text)
