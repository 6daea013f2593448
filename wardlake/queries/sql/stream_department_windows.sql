-- with: typed=delivered, flagged
SELECT
    window_start, department, count(*) AS total_records, count(*) FILTER (abnormal) AS abnormal_vitals_count,
    count(*) FILTER (high_risk) AS high_sepsis_risk_count, count(*) FILTER (alerted) AS nurse_alert_count,
    avg(heart_rate) FILTER (isfinite(heart_rate)) AS avg_heart_rate
FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, event_timestamp) - to_minutes(unnest([0, 30])) AS window_start FROM flagged)
WHERE window_start IS NOT NULL
GROUP BY ALL
