-- with: typed=delivered, flagged, readings, timelines
SELECT
    sim_patient_id, patient_id, event_timestamp,
    count(*) OVER recent AS readings_6h,
    avg(pulse) OVER recent AS mean_heart_rate_6h,
    avg(spo2_pct) FILTER (isfinite(spo2_pct)) OVER recent AS mean_spo2_pct_6h,
    avg(sepsis_risk_score) FILTER (isfinite(sepsis_risk_score)) OVER recent AS mean_sepsis_score_6h,
    pulse - lag(pulse) OVER (PARTITION BY patient_id ORDER BY position) AS heart_rate_change
FROM (SELECT *, IF(isfinite(heart_rate), heart_rate, NULL) AS pulse FROM timelines)
WINDOW recent AS (PARTITION BY patient_id ORDER BY event_timestamp RANGE INTERVAL 6 HOUR PRECEDING)
