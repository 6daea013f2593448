-- with: typed=delivered, flagged
WITH units AS (
    SELECT
        hour_from_admission AS time_index, department, admission_type,
        deterioration_next_12h, nurse_alert, abnormal, high_risk,
        (TRY_CAST(sepsis_risk_score AS DECIMAL(27, 10)) * 10000000000)::HUGEINT AS score,
        (TRY_CAST(COLUMNS('heart_rate|respiratory_rate|spo2_pct|temperature_c') AS DECIMAL(27, 10))
            * 10000000000)::HUGEINT AS "avg_\0"
    FROM flagged
    WHERE hour_from_admission IS NOT NULL
)
SELECT
    time_index, department, admission_type, count(*) AS total_records,
    sum(deterioration_next_12h)::BIGINT AS deterioration_cases, count(*) FILTER (abnormal) AS abnormal_vitals_cases,
    sum(nurse_alert)::BIGINT AS nurse_alert_cases, count(*) FILTER (high_risk) AS high_sepsis_risk_cases,
    sign(sum(score)) * ((abs(sum(score)) + 500000 * count(score)) // (1000000 * count(score))) / 10000
        AS avg_sepsis_risk_score,
    sign(sum(COLUMNS('avg_.*'))) * ((abs(sum(COLUMNS('avg_.*'))) + 50000000 * count(COLUMNS('avg_.*')))
        // (100000000 * count(COLUMNS('avg_.*')))) / 100 AS "\0"
FROM units
GROUP BY time_index, department, admission_type
