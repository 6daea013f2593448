-- with: typed=delivered, flagged
SELECT
    (3 - grouping(department) - grouping(admission_type) - grouping(sepsis_risk_category))::INT AS detail_level,
    department, admission_type, sepsis_risk_category,
    count(*) AS total_records,
    count(*) FILTER (abnormal) AS abnormal_vitals_count,
    sum(deterioration_next_12h)::BIGINT AS deterioration_next_12h_count,
    sum(nurse_alert)::BIGINT AS nurse_alert_count,
    count(*) FILTER (high_risk) AS high_sepsis_risk_count,
    abnormal_vitals_count / total_records AS abnormal_vitals_rate,
    deterioration_next_12h_count / total_records AS deterioration_next_12h_rate,
    nurse_alert_count / total_records AS nurse_alert_rate,
    high_sepsis_risk_count / total_records AS high_sepsis_risk_rate,
    avg(heart_rate) FILTER (isfinite(heart_rate)) AS avg_heart_rate,
    avg(respiratory_rate) FILTER (isfinite(respiratory_rate)) AS avg_respiratory_rate,
    avg(spo2_pct) FILTER (isfinite(spo2_pct)) AS avg_spo2_pct,
    avg(temperature_c) FILTER (isfinite(temperature_c)) AS avg_temperature_c,
    avg(sepsis_risk_score) FILTER (isfinite(sepsis_risk_score)) AS avg_sepsis_risk_score
FROM flagged
GROUP BY ROLLUP (department, admission_type, sepsis_risk_category)
