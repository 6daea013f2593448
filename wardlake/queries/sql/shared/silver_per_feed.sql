-- Silver with the fallbacks for columns that no event of a feed has.
WITH feeds AS (SELECT source_dataset AS feed, list_distinct(flatten(list(DISTINCT names))) AS sent FROM flagged GROUP BY ALL)
SELECT
    source_dataset, csv_row_number, sim_patient_id,
    IF('event_time' IN sent, event_timestamp, TIMESTAMP '2024-02-02') AS event_timestamp,
    IF('event_time' IN sent, event_date, DATE '2024-02-02') AS event_date,
    IF('department' IN sent, department, 'Unknown') AS department,
    IF('admission_type' IN sent, admission_type, 'Unknown') AS admission_type,
    IF(list_has_all(sent, ['heart_rate', 'respiratory_rate', 'spo2_pct', 'temperature_c', 'systolic_bp']),
        abnormal::INT, NULL) AS abnormal_vitals_flag,
    IF('sepsis_risk_score' IN sent, sepsis_risk_category, 'UNKNOWN') AS sepsis_risk_category,
    IF('deterioration_next_12h' IN sent, deterioration_next_12h, 0) AS deterioration_next_12h_flag,
    IF('nurse_alert' IN sent, nurse_alert, 0) AS nurse_alert_flag,
    high_risk::INT AS high_sepsis_risk_flag
FROM flagged JOIN feeds ON source_dataset IS NOT DISTINCT FROM feed
WHERE sim_patient_id IS NOT NULL OR 'sim_patient_id' NOT IN sent
