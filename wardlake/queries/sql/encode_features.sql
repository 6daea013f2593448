-- with: labelled
WITH learned AS (
    SELECT
        *,
        (SELECT list_sort(list(DISTINCT department)) FROM labelled WHERE NOT is_test) AS departments,
        (SELECT list_sort(list(DISTINCT admission_type)) FROM labelled WHERE NOT is_test) AS admission_types
    FROM labelled
)
SELECT
    row_id, is_test,
    [(slot = department)::DOUBLE FOR slot IN departments] || [(slot = admission_type)::DOUBLE FOR slot IN admission_types]
    || [time_index, total_records, abnormal_vitals_cases, nurse_alert_cases, high_sepsis_risk_cases,
        avg_sepsis_risk_score, avg_heart_rate, avg_respiratory_rate, avg_spo2_pct, avg_temperature_c] AS features
FROM learned
