-- with: typed=delivered, flagged, readings, timelines
SELECT
    event_date, department,
    (row_number() OVER (PARTITION BY event_date, department ORDER BY max(sepsis_risk_score) DESC, patient_id))::INT
        AS risk_rank,
    patient_id,
    max(sepsis_risk_score) AS peak_score,
    first(event_timestamp ORDER BY sepsis_risk_score DESC, event_timestamp) AS peak_at,
    count(*) AS readings
FROM timelines
WHERE isfinite(sepsis_risk_score)
GROUP BY event_date, department, patient_id
QUALIFY risk_rank <= 10
