-- with: objects, fields, converted, typed=cast_events, flagged, silver_per_feed
SELECT
    source_dataset, csv_row_number, sim_patient_id, event_timestamp, event_date, department,
    abnormal_vitals_flag, sepsis_risk_category
FROM silver_per_feed
