-- One typed row for every event of `converted`.
WITH maps AS (
    SELECT
        list(name) AS names,
        map_from_entries(list((name, text))) AS t,
        map_from_entries(list((name, number))) AS d,
        map_from_entries(list((name, whole))) AS l,
        map_from_entries(list((name, TRY_CAST(whole AS INT)))) AS i,
        max(moment) FILTER (name = 'event_time') AS event_timestamp
    FROM converted
    GROUP BY file_path, line_no
)
SELECT
    t['source_dataset'] AS source_dataset, t['simulation_type'] AS simulation_type,
    l['batch_id'] AS batch_id, i['cycle'] AS cycle, l['csv_row_number'] AS csv_row_number,
    t['sim_patient_id'] AS sim_patient_id, t['sim_device_id'] AS sim_device_id, t['sim_gateway_id'] AS sim_gateway_id,
    nullif(t['department'], '') AS department, t['event_time'] AS event_time, t['ingestion_time'] AS ingestion_time,
    l['patient_id'] AS patient_id, t['admission_type'] AS admission_type,
    d['heart_rate'] AS heart_rate, d['respiratory_rate'] AS respiratory_rate, d['spo2_pct'] AS spo2_pct,
    d['temperature_c'] AS temperature_c, d['systolic_bp'] AS systolic_bp, d['diastolic_bp'] AS diastolic_bp,
    d['oxygen_flow'] AS oxygen_flow, d['wbc_count'] AS wbc_count, d['lactate'] AS lactate,
    d['creatinine'] AS creatinine, d['crp_level'] AS crp_level, d['hemoglobin'] AS hemoglobin,
    d['sepsis_risk_score'] AS sepsis_risk_score, d['baseline_risk_score'] AS baseline_risk_score,
    i['hour_from_admission'] AS hour_from_admission, i['mobility_score'] AS mobility_score,
    i['nurse_alert'] AS nurse_alert, i['age'] AS age, i['comorbidity_index'] AS comorbidity_index,
    i['los_hours'] AS los_hours, i['deterioration_event'] AS deterioration_event,
    i['deterioration_within_12h_from_admission'] AS deterioration_within_12h_from_admission,
    i['deterioration_hour'] AS deterioration_hour, i['deterioration_next_12h'] AS deterioration_next_12h,
    event_timestamp, names
FROM maps
