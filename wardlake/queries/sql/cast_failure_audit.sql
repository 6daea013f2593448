-- with: objects, fields, converted
WITH targets AS (
    SELECT 'double' AS target, unnest(['heart_rate', 'respiratory_rate', 'spo2_pct', 'temperature_c', 'systolic_bp',
        'diastolic_bp', 'oxygen_flow', 'wbc_count', 'lactate', 'creatinine', 'crp_level', 'hemoglobin',
        'sepsis_risk_score', 'baseline_risk_score']) AS name
    UNION ALL
    SELECT 'bigint', unnest(['batch_id', 'csv_row_number', 'patient_id'])
    UNION ALL
    SELECT 'int', unnest(['cycle', 'hour_from_admission', 'mobility_score', 'nurse_alert', 'age', 'comorbidity_index',
        'los_hours', 'deterioration_event', 'deterioration_within_12h_from_admission', 'deterioration_hour',
        'deterioration_next_12h'])
), expected AS (
    SELECT
        file_path, line_no, json_extract_string(event, '$.source_dataset') AS source_dataset,
        unnest((SELECT list(targets) FROM targets), recursive := true)
    FROM objects
    WHERE json_extract_string(event, '$.sim_patient_id') IS NOT NULL
)
SELECT
    source_dataset, name AS column_name,
    count(*) - count(text) AS missing_values,
    count(result) AS converted_values,
    count(text) - count(result) AS failed_values,
    min(text) FILTER (result IS NULL AND kind = 'VARCHAR') AS failed_example
FROM (
    SELECT *, CASE target WHEN 'double' THEN number WHEN 'bigint' THEN whole ELSE TRY_CAST(whole AS INT) END AS result
    FROM expected LEFT JOIN converted USING (file_path, line_no, name))
GROUP BY ALL
