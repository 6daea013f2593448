-- Summed daily counts, and unweighted means of the daily rates and means, rounded half up.
WITH units AS (
    SELECT
        department, admission_type, sepsis_risk_category, total_records, abnormal_vitals_count,
        deterioration_next_12h_count, nurse_alert_count, high_sepsis_risk_count,
        round(10000 * COLUMNS(['abnormal_vitals_rate', 'deterioration_next_12h_rate', 'nurse_alert_rate',
            'high_sepsis_risk_rate', 'avg_sepsis_risk_score']))::BIGINT AS "four_\0",
        round(10000 * COLUMNS('avg_(heart_rate|respiratory_rate|spo2_pct|temperature_c)'))::BIGINT AS "two_\0"
    FROM daily
), summed AS (
    SELECT
        department, admission_type, sepsis_risk_category,
        sum(COLUMNS('total_records|.*_count'))::BIGINT AS "\0",
        sign(sum(COLUMNS('four_(.*)'))) * ((2 * abs(sum(COLUMNS('four_(.*)'))) + count(COLUMNS('four_(.*)')))
            // (2 * count(COLUMNS('four_(.*)')))) / 10000 AS "\1",
        sign(sum(COLUMNS('two_(.*)'))) * ((abs(sum(COLUMNS('two_(.*)'))) + 50 * count(COLUMNS('two_(.*)')))
            // (100 * count(COLUMNS('two_(.*)')))) / 100 AS "\1"
    FROM units
    GROUP BY department, admission_type, sepsis_risk_category
)
SELECT * EXCLUDE (avg_sepsis_risk_score), avg_sepsis_risk_score FROM summed
