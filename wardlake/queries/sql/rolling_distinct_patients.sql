-- with: typed=delivered, flagged
WITH days AS (SELECT DISTINCT department AS ward, event_date AS last_day FROM flagged WHERE event_date IS NOT NULL)
SELECT
    department, last_day AS event_date, count(*) AS window_records,
    count(DISTINCT patient_id) AS patients, count(DISTINCT patient_id) FILTER (high_risk) AS high_risk_patients
FROM days JOIN flagged ON ward IS NOT DISTINCT FROM department AND event_date BETWEEN last_day - 6 AND last_day
GROUP BY department, last_day
