-- Gold metrics. Means and rates are rounded half up in integer arithmetic on ten-billionths.
WITH units AS (
    SELECT
        event_date, department, admission_type, sepsis_risk_category,
        abnormal::INT AS abnormal_vitals_flag,
        deterioration_next_12h AS deterioration_next_12h_flag,
        nurse_alert AS nurse_alert_flag,
        high_risk::INT AS high_sepsis_risk_flag,
        (TRY_CAST(COLUMNS([
            'heart_rate', 'respiratory_rate', 'spo2_pct', 'temperature_c', 'systolic_bp', 'diastolic_bp',
            'oxygen_flow', 'wbc_count', 'lactate', 'creatinine', 'crp_level', 'hemoglobin', 'sepsis_risk_score',
            'baseline_risk_score', 'age', 'mobility_score', 'comorbidity_index', 'los_hours'
        ]) AS DECIMAL(27, 10)) * 10000000000)::HUGEINT AS "avg_\0"
    FROM flagged
)
SELECT
    event_date, department, admission_type, sepsis_risk_category,
    count(*) AS total_records,
    sum(COLUMNS('(.*)_flag'))::BIGINT AS "\1_count",
    sign(sum(COLUMNS('(.*)_flag')))
        * ((20000 * abs(sum(COLUMNS('(.*)_flag'))) + count(*)) // (2 * count(*))) / 10000 AS "\1_rate",
    sign(sum(COLUMNS('avg_.*'))) * ((abs(sum(COLUMNS('avg_.*'))) + 500000 * count(COLUMNS('avg_.*')))
        // (1000000 * count(COLUMNS('avg_.*')))) / 10000 AS "\0"
FROM units
GROUP BY event_date, department, admission_type, sepsis_risk_category
