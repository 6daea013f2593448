WITH cells AS (
    SELECT id, variable, IF(isfinite(value), value, NULL) AS value
    FROM (
        SELECT *, row_number() OVER (ORDER BY sim_patient_id, ingestion_time) AS id FROM observations
    ) UNPIVOT INCLUDE NULLS (value FOR variable IN (
        heart_rate, respiratory_rate, spo2_pct, temperature_c, systolic_bp, diastolic_bp, oxygen_flow, wbc_count,
        lactate, creatinine, crp_level, hemoglobin, sepsis_risk_score, baseline_risk_score, deterioration_next_12h))
)
SELECT
    a.variable AS variable_a, b.variable AS variable_b, count(a.value + b.value) AS pair_count,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b ON a.id = b.id AND a.variable < b.variable
GROUP BY ALL
