-- The rows of `typed` with their date, warning signals and risk band.
SELECT
    *,
    event_timestamp::DATE AS event_date,
    coalesce(heart_rate > 120 OR respiratory_rate > 24 OR spo2_pct < 92
        OR temperature_c > 38 OR systolic_bp < 90, false) AS abnormal,
    coalesce(sepsis_risk_score >= 0.7, false) AS high_risk,
    coalesce(nurse_alert = 1, false) AS alerted,
    CASE WHEN high_risk THEN 'HIGH' WHEN sepsis_risk_score >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS sepsis_risk_category
FROM typed
