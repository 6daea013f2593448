-- with: typed=delivered, flagged, readings, timelines
SELECT
    patient_id, count(*) AS readings, min(event_timestamp) AS first_seen_at, max(event_timestamp) AS last_seen_at,
    first(department ORDER BY position) FILTER (department IS NOT NULL) AS first_department,
    last(department ORDER BY position) FILTER (department IS NOT NULL) AS last_department,
    count(DISTINCT department) AS department_count,
    count(*) FILTER (abnormal) AS abnormal_readings, count(*) FILTER (alerted) AS nurse_alerts,
    max(sepsis_risk_score) FILTER (isfinite(sepsis_risk_score)) AS peak_sepsis_score,
    count(*) FILTER (deterioration_event = 1) > 0 AS deteriorated
FROM timelines
GROUP BY patient_id
